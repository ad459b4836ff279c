"""Main build job: transform dataset documents into the ten stored marts."""

from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce
from operator import call

from pyspark.sql import DataFrame

from metamart.operators.columns import columns
from metamart.operators.datasets import datasets, schemas
from metamart.operators.lineage import extract_lineage_edges, sources
from metamart.operators.nodes import nodes
from metamart.operators.search import search_entries
from metamart.operators.semantics import (
    column_semantics,
    build_entity_links,
    semantic_entities,
    semantic_models,
)
from metamart.operators.validation import strict_value_violations
from metamart.plans.reports import report, report_missing
from metamart.schemas import MART_SCHEMAS, enforce_schema
from metamart.session import map_concurrently
from metamart.sources.documents import ARTIFACTS, Documents
from metamart.sources.raw import RawLayer
from metamart.storage.marts import MartStore

ALL_MARTS = tuple(MART_SCHEMAS)


class InvalidInputError(ValueError):
    """Raised when a strict build finds missing documents or invalid values. The marts are left unchanged."""


@dataclass(frozen=True)
class InputProblemCounts:
    """Row counts of a build's missing-document and invalid-value reports."""

    missing_documents: int
    bad_values: int

    def refuse(self, report_location: str) -> None:
        """Raise ``InvalidInputError`` if either count is nonzero."""
        if self.missing_documents or self.bad_values:
            summary = f"{self.missing_documents} missing documents and {self.bad_values} bad values"
            raise InvalidInputError(f"{summary}; see {report_location}")


def build_marts(
    manifests: DataFrame,
    catalogs: DataFrame,
    descriptors: DataFrame,
    mart_names: Collection[str] = ALL_MARTS,
) -> dict[str, DataFrame]:
    """Build the requested marts and validate each against its declared schema."""
    builders = {
        "mart_datasets": lambda: datasets(descriptors, manifests),
        "mart_schemas": lambda: schemas(descriptors),
        "mart_nodes": lambda: nodes(manifests, descriptors),
        "mart_columns": lambda: columns(manifests, catalogs),
        "mart_sources": lambda: sources(manifests),
        "mart_semantic_models": lambda: semantic_models(manifests),
        "mart_lineage_edges": lambda: extract_lineage_edges(manifests),
        "mart_column_semantics": lambda: column_semantics(manifests),
        "mart_entity_links": lambda: build_entity_links(semantic_entities(manifests)),
        "mart_search_entries": lambda: search_entries(manifests),
    }

    def build_and_validate(name: str) -> DataFrame:
        return enforce_schema(builders[name](), MART_SCHEMAS[name])

    return dict(
        zip(
            mart_names,
            map_concurrently(manifests.sparkSession, build_and_validate, mart_names),
        )
    )


def build_catalog(
    documents: Documents,
    store: MartStore,
    *,
    strict: bool = False,
    marts: Collection[str] = ALL_MARTS,
    descriptors: DataFrame | None = None,
) -> InputProblemCounts:
    """Rebuild and overwrite ``marts`` in the store, using prepared ``descriptors`` if given.

    Missing documents and invalid values are reported under ``<store>/reports``. If there are any, a strict build raises
    ``InvalidInputError``; a non-strict build continues with the usable input. Each mart is replaced atomically and
    depends only on the documents, so an interrupted build is safe to rerun.
    """
    with documents.cached(*ARTIFACTS):
        checks = (
            lambda: report_missing(documents, f"{store.path}/reports", *ARTIFACTS),
            lambda: _report_invalid_values(documents, store),
        )
        problem_counts = InputProblemCounts(
            *map_concurrently(store.spark, call, checks)
        )
        if strict:
            problem_counts.refuse(f"{store.path}/reports")
        _replace_marts(
            documents,
            documents.descriptors if descriptors is None else descriptors,
            store,
            marts,
        )
    return problem_counts


def build_from_raw(
    raw: RawLayer,
    store: MartStore,
    *,
    strict: bool = False,
    marts: Collection[str] = ALL_MARTS,
) -> InputProblemCounts:
    """Build the marts like ``build_catalog``, but from the stored raw tables instead of the documents.

    Missing documents are only counted, since they were reported when the raw tables were written.
    """
    missing_dfs = (
        raw.registry.join(raw.table(artifact).read(), "datasource", "left_anti")
        for artifact in ARTIFACTS
    )
    checks = (
        reduce(DataFrame.union, missing_dfs).count,
        lambda: _report_invalid_values(raw, store),
    )
    problem_counts = InputProblemCounts(*map_concurrently(store.spark, call, checks))
    if strict:
        problem_counts.refuse(f"{raw.path}/missing_artifacts and {store.path}/reports")
    _replace_marts(raw, raw.descriptors, store, marts)
    return problem_counts


def _report_invalid_values(documents: Documents | RawLayer, store: MartStore) -> int:
    violations = strict_value_violations(documents.manifests, documents.catalogs)
    return report(
        violations, f"{store.path}/reports/strict_value_violations", "unreadable values"
    )


def _replace_marts(
    documents: Documents | RawLayer,
    descriptors: DataFrame,
    store: MartStore,
    marts: Collection[str],
) -> None:
    mart_dfs = build_marts(documents.manifests, documents.catalogs, descriptors, marts)
    with store.journal.recording(marts):
        map_concurrently(
            store.spark, lambda name: store.replace(name, mart_dfs[name]), mart_dfs
        )
