"""End-to-end catalog refresh."""

from metamart.plans.build import InputProblemCounts, build_catalog
from metamart.plans.intake import prepare_descriptors
from metamart.plans.publish import publish
from metamart.sources.documents import DESCRIPTOR, Documents
from metamart.storage.marts import MartStore
from metamart.storage.serving import ServingStore


def refresh_catalog(
    documents: Documents, marts: MartStore, serving: ServingStore, strict: bool = False
) -> InputProblemCounts:
    """Prepare the descriptors, build the marts and publish them. If the build fails, nothing is published."""
    with documents.cached(DESCRIPTOR):
        descriptors = prepare_descriptors(documents, f"{marts.path}/descriptors")
        problem_counts = build_catalog(
            documents, marts, strict=strict, descriptors=descriptors
        )
    publish(marts, serving)
    return problem_counts
