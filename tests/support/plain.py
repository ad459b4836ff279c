"""Pure-Python reference implementation of the catalog, used as a test oracle that shares no logic with the library.

Each public ``ReferenceCatalog`` method named after a query returns that query's expected rows.
"""

import json
import re
import tomllib
import unicodedata
from collections import Counter, defaultdict, namedtuple
from datetime import UTC, date, datetime, timedelta
from functools import cache, cached_property
from itertools import groupby, pairwise

import pyarrow.parquet as pq

from metamart.analytics.key_domains import PLACEHOLDERS
from metamart.functions.text import WHITESPACE_CHARS
from metamart.schemas import MART_SCHEMAS, SERVED_NODES, SERVING_TABLES

ARTIFACTS = ("manifest", "catalog", "descriptor")
DECEMBER_START = datetime(2025, 12, 1, tzinfo=UTC)
ATTRIBUTES = ("license", "license_url", "source_url")
SPACE_CHARS = "".join(
    chr(code) for code in range(0x3001) if unicodedata.category(chr(code)) == "Zs"
)

Upload = namedtuple(
    "Upload", "uploaded_at upload_id datasource received_at body state doc"
)
Dataset = namedtuple("Dataset", MART_SCHEMAS["mart_datasets"].names)
Node = namedtuple("Node", MART_SCHEMAS["mart_nodes"].names)
Column = namedtuple("Column", MART_SCHEMAS["mart_columns"].names)


def at(value, *path):
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def to_canonical_json(value):
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"), sort_keys=True)


def text(value, *path):
    value = at(value, *path)
    return (
        value if value is None or isinstance(value, str) else to_canonical_json(value)
    )


def get_subtree_json(value, *path):
    """Serialize the subtree at ``path`` as JSON. 1.0 and 1 are the same JSON number, and the marts write it as 1."""
    if path[-1] in get_object_at(value, *path[:-1]):
        return to_canonical_json(
            json.loads(
                to_canonical_json(at(value, *path)),
                parse_float=lambda literal: json.loads(literal.removesuffix(".0")),
            )
        )
    return None


def get_object_at(value, *path):
    return at(value, *path) if isinstance(at(value, *path), dict) else {}


def elements(value, *path):
    return at(value, *path) if isinstance(at(value, *path), list) else []


def first(*values):
    return next((value for value in values if value is not None), None)


def fold(value):
    return value.encode().lower().decode()


def nulls_last_key(*values):
    return [(value is None, value) for value in values]


def tags(resource):
    return [text(tag) for tag in elements(resource, "meta", "tags") if tag is not None]


def flag(node):
    return fold(text(node, "meta", "published") or "") in ("true", "t", "yes", "y", "1")


def models(manifest):
    return {
        key: node
        for key, node in get_object_at(manifest, "nodes").items()
        if at(node, "resource_type") == "model"
    }


def columns(document):
    nodes = get_object_at(document, "nodes").items()
    return {
        (key, name): column
        for key, node in nodes
        for name, column in get_object_at(node, "columns").items()
    }


def column_types(catalog):
    return {key: text(column, "type") for key, column in columns(catalog).items()}


def edges(manifest):
    parent_lists = get_object_at(manifest, "parent_map").items()
    return [
        (child, text(parent))
        for child, parents in parent_lists
        for parent in elements(parents)
    ]


def shortest_path_lengths(edge_list, start):
    """Return the BFS distance from ``start`` to every other id reachable via the ``(src, dst)`` edges."""
    distances = {start: 0}
    for vertex in (queue := [start]):
        for neighbor in (
            dst
            for src, dst in edge_list
            if src == vertex and dst is not None and dst not in distances
        ):
            distances[neighbor] = distances[vertex] + 1
            queue.append(neighbor)
    return {vertex: distance for vertex, distance in distances.items() if distance}


def size(body):
    return None if body is None else len(body.encode())


def href(datasource, node):
    parts = (datasource, text(node, "schema"), text(node, "name"))
    return None if None in parts else "/".join(("/datasets", *parts))


def _parse_artifact(artifact, body):
    if not body:
        return ("deleted" if body is None else "empty"), None
    try:
        doc = json.loads(
            json.dumps(tomllib.loads(body), default=str)
            if artifact == "descriptor"
            else body
        )
    except ValueError:
        doc = None
    return ("ok", doc) if isinstance(doc, dict) else ("unreadable", None)


@cache
def plain_catalog(folder, received_before=None):
    return ReferenceCatalog(folder, received_before)


class ReferenceCatalog:
    def __init__(self, folder, received_before):
        self.folder = folder
        self.registry = set(
            pq.read_table(f"{folder}/dataset_registry.parquet")[
                "datasource"
            ].to_pylist()
        )
        self.history = {artifact: defaultdict(list) for artifact in ARTIFACTS}
        for artifact in ARTIFACTS:
            rows = pq.read_table(
                f"{folder}/{artifact}_uploads.parquet", columns=list(Upload._fields[:5])
            ).to_pylist()
            for row in sorted({tuple(row.values()) for row in rows}):
                upload = Upload(*row, *_parse_artifact(artifact, row[-1]))
                if received_before is None or upload.received_at < received_before:
                    self.history[artifact][upload.datasource].append(upload)
        self.manifests, self.catalogs, self.descriptors = (
            {
                name: uploads[-1].doc
                for name, uploads in self.registered(artifact)
                if uploads[-1].state == "ok"
            }
            for artifact in ARTIFACTS
        )

    @property
    def earlier(self):
        return plain_catalog(self.folder, DECEMBER_START)

    def registered(self, artifact):
        return [
            (name, uploads)
            for name, uploads in self.history[artifact].items()
            if name in self.registry
        ]

    def files(self):
        return [
            (artifact, name, uploads)
            for artifact in ARTIFACTS
            for name, uploads in self.history[artifact].items()
        ]

    def latest_id(self, artifact, datasource, state=None):
        latest = self.history[artifact].get(datasource, [None])[-1]
        return latest.upload_id if latest and state in (None, latest.state) else None

    @cached_property
    def nodes(self):
        manifests = self.manifests.items()
        return {
            (name, key): node
            for name, doc in manifests
            for key, node in get_object_at(doc, "nodes").items()
        }

    @cached_property
    def published(self):
        return {
            key: node
            for key, node in self.nodes.items()
            if at(node, "resource_type") == "model" and flag(node)
        }

    def inherited(self, datasource, unique_id, attribute="license"):
        node = self.nodes[datasource, unique_id]
        if text(node, "meta", attribute):
            return text(node, "meta", attribute), "node"
        if datasource not in self.descriptors:
            return None, "none"
        meta = at(self.descriptors[datasource], "meta")
        schema_value = text(meta, "schemas", text(node, "schema"), attribute)
        return (
            (text(meta, attribute) or "", "dataset")
            if schema_value is None
            else (schema_value, "schema")
        )

    def database_url(self, datasource):
        public_url = text(
            self.descriptors[datasource], "targets", "default", "public_url"
        )
        base_url = first(public_url, "https://default.example.org")
        return f"{base_url}/{datasource}/ducklake.duckdb"

    def semantic_tables(self):
        for name, doc in self.manifests.items():
            for key, semantic_model in get_object_at(doc, "semantic_models").items():
                alias = text(semantic_model, "node_relation", "alias")
                yield name, key, semantic_model, (
                    None if alias is None else f"model.{name}.{alias}"
                )

    @cache
    def members(self, member_field):
        return [
            (
                name,
                table,
                text(member, "name"),
                first(text(member, "expr"), text(member, "name")),
                member,
            )
            for name, _, semantic_model, table in self.semantic_tables()
            for member in elements(semantic_model, member_field)
        ]

    def prepare_descriptors(self):
        for row in self.mart_datasets():
            yield (
                *(
                    row.datasource,
                    row.title,
                    row.description,
                    row.cover,
                    row.tags_json,
                    row.repository_url,
                ),
                *(
                    row.schedule,
                    row.license,
                    row.license_url,
                    row.source_url,
                    row.ducklake_url,
                    row.schemas_json,
                ),
            )

    def storage_inventory(self):
        for artifact, name, uploads in self.files():
            latest = uploads[-1]
            is_registered = name in self.registry
            yield artifact, name, latest.upload_id, latest.uploaded_at, latest.state, size(
                latest.body
            ), len(
                uploads
            ), is_registered

    def missing_artifacts(self):
        for artifact in ARTIFACTS:
            for name in self.registry:
                uploads = self.history[artifact].get(name, [])
                if not uploads or uploads[-1].state != "ok":
                    last_ok_at = max(
                        (
                            upload.uploaded_at
                            for upload in uploads
                            if upload.state == "ok"
                        ),
                        default=None,
                    )
                    yield name, artifact, (
                        uploads[-1].state if uploads else "never_uploaded"
                    ), last_ok_at

    def quarantine_bad_uploads(self):
        for artifact, name, uploads in self.files():
            for index, upload in enumerate(uploads):
                if upload.state in ("empty", "unreadable"):
                    repaired_at = first(
                        *(
                            later.uploaded_at
                            for later in uploads[index:]
                            if later.state == "ok"
                        )
                    )
                    yield artifact, upload.upload_id, name, upload.uploaded_at, upload.state, size(
                        upload.body
                    ), repaired_at

    def mart_datasets(self):
        for name, doc in self.descriptors.items():
            run_metadata = at(self.manifests.get(name), "metadata")
            row = Dataset(
                *(text(doc, "meta", field) or "" for field in Dataset._fields)
            )
            yield row._replace(
                datasource=name,
                ducklake_url=self.database_url(name),
                tags_json=get_subtree_json(doc, "meta", "tags") or "[]",
                schemas_json=get_subtree_json(doc, "meta", "schemas") or "{}",
                dbt_version=text(run_metadata, "dbt_version"),
                dbt_generated_at=text(run_metadata, "generated_at"),
                dbt_invocation_id=text(run_metadata, "invocation_id"),
                readme=None,
            )

    def mart_schemas(self):
        for name, doc in self.descriptors.items():
            yield from (
                (name, key, text(entry, "title"))
                for key, entry in get_object_at(doc, "meta", "schemas").items()
            )

    def mart_nodes(self):
        paths = "resource_type name schema database alias description config.materialized access original_file_path"
        for name, doc in self.manifests.items():
            nodes = get_object_at(doc, "nodes")
            sorted_ids = sorted(
                nodes,
                key=lambda key: nulls_last_key(
                    text(nodes[key], "schema"), text(nodes[key], "name"), key
                ),
            )
            for index, key in enumerate(sorted_ids, 1):
                node = nodes[key]
                yield Node(
                    *(
                        name,
                        key,
                        *(text(node, *path.split(".")) for path in paths.split()),
                    ),
                    *(text(node, "meta", "title") or "", flag(node)),
                    *(
                        self.inherited(name, key, attribute)[0]
                        for attribute in ATTRIBUTES
                    ),
                    get_subtree_json(node, "meta", "tags"),
                    *(
                        get_subtree_json(node, field)
                        for field in (
                            "meta",
                            "config",
                            "depends_on",
                            "refs",
                            "sources",
                            "fqn",
                        )
                    ),
                    *(
                        (text(node, "compiled_code") or "").strip(SPACE_CHARS) or None,
                        index,
                    ),
                )

    def mart_columns(self):
        row_numbers = Counter()
        for key, column, name in sorted(
            (*pair, name)
            for name, doc in self.manifests.items()
            for pair in columns(doc)
        ):
            row_numbers[key] += 1
            declared = at(self.nodes[name, key], "columns", column)
            physical = at(self.catalogs.get(name), "nodes", key, "columns", column)
            index = text(physical, "index") or ""
            index = (
                int(index)
                if re.fullmatch("-?[0-9]+", index) and -(2**31) <= int(index) < 2**31
                else row_numbers[key]
            )
            yield Column(
                *(
                    name,
                    key,
                    text(self.nodes[name, key], "name"),
                    column,
                    index,
                    text(declared, "meta", "title") or "",
                ),
                *(
                    text(declared, "description"),
                    first(text(physical, "type"), text(declared, "data_type"), ""),
                ),
                *(
                    get_subtree_json(declared, "meta"),
                    get_subtree_json(declared, "constraints"),
                    True,
                ),
            )

    def mart_column_semantics(self):
        for role, member_field in (
            ("entity", "entities"),
            ("dimension", "dimensions"),
            ("measure", "measures"),
        ):
            for datasource, table, name, expr, member in self.members(member_field):
                column = (
                    expr if expr and expr.isascii() and expr.isidentifier() else None
                )
                type_and_agg = (
                    (None, text(member, "agg"))
                    if role == "measure"
                    else (text(member, "type"), None)
                )
                yield datasource, table, column, role, name, *type_and_agg, text(
                    member, "description"
                ) or ""

    def mart_entity_links(self):
        endpoints = defaultdict(list)
        for datasource, table, name, expr, member in self.members("entities"):
            endpoints[name].append((datasource, table, text(member, "type"), expr))
        endpoints.pop(None, None)
        pairs = (
            (name, a, b)
            for name, group in endpoints.items()
            for a in group
            for b in group
        )
        return [(*a[:2], name, *a[2:], *b) for name, a, b in pairs if a[:2] != b[:2]]

    def serving_rows(self):
        """Return the rows of each serving table in insertion order. The first value of each row is its key."""

        def normalize_tags(tags_json):
            return None if tags_json == "null" else tags_json

        nodes = [row for row in self.mart_nodes() if row.resource_type == "model"]
        nodes.sort(key=lambda row: (row.datasource, row.node_index))
        model_keys = {row[:2] for row in nodes}
        column_rows = [
            (f"{row.unique_id}/{row.column_name}", *row[:4])
            + (row.title, row.description or "", row.data_type, row.column_index)
            for row in self.mart_columns()
            if row[:2] in model_keys
        ]
        semantics = [
            (f"{row[1]}/{row[2] or '_'}/{row[3]}/{row[4]}", *row[:-1])
            for row in self.mart_column_semantics()
        ]
        rows_per_table = (
            sorted(
                (*row[:7], normalize_tags(row.tags_json), *row[12:14])
                for row in self.mart_datasets()
            ),
            [
                (f"{name}/{key}", name, key, title or "")
                for name, key, title in sorted(self.mart_schemas())
            ],
            [
                (
                    row[1],
                    row[0],
                    *row[2:6],
                    row.description or "",
                    row.materialized,
                    row.title,
                    *row[13:16],
                )
                + (
                    int(row.is_published),
                    normalize_tags(row.tags_json),
                    row.compiled_code,
                    row.file_path,
                    row.node_index,
                )
                for row in nodes
            ],
            sorted(column_rows, key=lambda row: (row[1], row[-1], row[0], row[2])),
            sorted(
                semantics, key=lambda row: nulls_last_key(*row[1:4], row[0], *row[4:])
            ),
        )
        return {table.name: rows for table, rows in zip(SERVING_TABLES, rows_per_table)}

    @cached_property
    def served(self):
        return {
            table: {row[0]: row for row in rows}
            for table, rows in self.serving_rows().items()
        }

    def export_datasets(self):
        return self.served["catalog_datasets"].values()

    def export_schemas(self):
        return self.served["catalog_schemas"].values()

    def export_nodes(self):
        return self.served["catalog_nodes"].values()

    def publish_serving_tables(self):
        for table in SERVING_TABLES:
            row_counts = Counter(
                row[table.schema.names.index("datasource")]
                for row in self.served[table.name].values()
            )
            yield from ((table.name, *item) for item in row_counts.items())

    def publish_dry_run(self):
        rows = self.serving_rows()
        statements = [("delete", table, None, None) for table in rows]
        for table in SERVING_TABLES:
            datasource_index = table.schema.names.index("datasource")
            statements += [
                ("insert", table.name, row[datasource_index], row[0])
                for row in rows[table.name]
            ]
        return [
            (index + 1, index // 200 + 1, *statement)
            for index, statement in enumerate(statements)
        ]

    def publish_changed_rows(self):
        for table, new in self.served.items():
            old = self.earlier.served[table]
            changed_keys = {key for key, _ in old.items() ^ new.items()}
            op_counts = Counter(
                "insert" if key not in old else "update" if key in new else "delete"
                for key in changed_keys
            )
            yield from ((table, *item) for item in op_counts.items())

    def upsert_serving_nodes(self):
        old = self.earlier.served["catalog_nodes"]
        new = self.served["catalog_nodes"]
        yield from ((key, "delete", old[key][1], "") for key in old.keys() - new.keys())
        yield from ((key, "insert", new[key][1], "") for key in new.keys() - old.keys())
        for key in old.keys() & new.keys():
            column_values = zip(SERVED_NODES.schema.names, old[key], new[key])
            if changed_columns := sorted(
                name for name, before, after in column_values if before != after
            ):
                yield key, "update", new[key][1], ",".join(changed_columns)

    def merge_changed_datasets(self):
        for row in self.mart_nodes():
            new_ids = [
                self.latest_id(artifact, row.datasource)
                for artifact in ("manifest", "descriptor")
            ]
            old_ids = [
                self.earlier.latest_id(artifact, row.datasource)
                for artifact in ("manifest", "descriptor")
            ]
            yield *row[
                :2
            ], row.name, row.is_published, row.license, row.node_index, new_ids[
                0
            ], new_ids != old_ids

    def merge_entity_links(self):
        old = set(self.earlier.mart_entity_links())
        new = set(self.mart_entity_links())
        counts = [
            Counter(link[2] for link in links)
            for links in (old, new - old, old - new, new)
        ]
        return [
            (name, *(count[name] for count in counts)) for name in counts[0] | counts[3]
        ]

    def inherited_attributes(self):
        return [
            (
                *key,
                *(part for name in ATTRIBUTES for part in self.inherited(*key, name)),
            )
            for key in self.nodes
        ]

    def published_table_licenses(self):
        rows = (row for row in self.mart_nodes() if row[:2] in self.published)
        return [
            (
                *row[:2],
                row.schema_name,
                row.name,
                row.title,
                row.license,
                row.node_index,
            )
            for row in rows
        ]

    def license_rollup(self):
        groups = defaultdict(list, {("total", "(all)", "(all)"): []})
        for key, node in self.published.items():
            value, level = self.inherited(*key)
            label = value or "(none)"
            for group in (
                ("total", "(all)", "(all)"),
                ("license", label, "(all)"),
                ("level", label, level),
            ):
                groups[group].append((key[0], len(get_object_at(node, "columns"))))
        return [
            (
                *group,
                len(rows),
                sum(num_columns for _, num_columns in rows),
                len(dict(rows)),
            )
            for group, rows in groups.items()
        ]

    def license_changes(self):
        for key in self.published.keys() & self.earlier.published.keys():
            (old, old_level), (new, new_level) = self.earlier.inherited(
                *key
            ), self.inherited(*key)
            if old != new:
                yield *key, old, new, old_level, new_level

    def upstream_license_conflicts(self):
        for name, key in self.published:
            model_license = self.inherited(name, key)[0]
            ancestors_by_license = defaultdict(list)
            for ancestor, distance in shortest_path_lengths(
                edges(self.manifests[name]), key
            ).items():
                if (name, ancestor) in self.nodes:
                    ancestors_by_license[self.inherited(name, ancestor)[0]].append(
                        (distance, ancestor)
                    )
            for upstream_license, ancestors in ancestors_by_license.items():
                if upstream_license and upstream_license != model_license:
                    yield name, key, upstream_license, model_license, len(
                        ancestors
                    ), *reversed(min(ancestors))

    def breaking_change_impact(self):
        for name in self.catalogs.keys() & self.earlier.catalogs.keys():
            old, new = column_types(self.earlier.catalogs[name]), column_types(
                self.catalogs[name]
            )
            dropped = Counter(column[0] for column in old if column not in new)
            retyped = Counter(
                column[0]
                for column in old
                if column in new and old[column] != new[column]
            )
            manifest = self.manifests.get(name)
            for key in dropped | retyped:
                downstream = (
                    shortest_path_lengths(
                        [edge[::-1] for edge in edges(manifest)], key
                    ).keys()
                    & models(manifest).keys()
                )
                num_published = sum(
                    (name, model_id) in self.published for model_id in downstream
                )
                yield name, key, dropped[key], retyped[key], len(
                    downstream
                ), num_published

    def dataset_dependencies(self):
        for name, doc in self.manifests.items():
            source_counts = Counter(
                text(source, "database")
                for source in get_object_at(doc, "sources").values()
            )
            for upstream, num_sources in source_counts.items():
                if upstream != name and upstream in self.registry:
                    yield name, upstream, (
                        self.database_url(upstream)
                        if upstream in self.descriptors
                        else None
                    ), num_sources

    def dataset_freshness(self):
        for row in self.mart_datasets():
            match = re.fullmatch(
                r"(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)(\.\d+)?Z", row.dbt_generated_at or ""
            )
            try:
                build_date = (
                    datetime.strptime(match[1], "%Y-%m-%dT%H:%M:%S").date()
                    if match
                    else None
                )
            except ValueError:
                build_date = None
            age_days = build_date and (date(2026, 1, 1) - build_date).days
            max_age_days = {"daily": 1, "weekly": 7, "monthly": 31, "yearly": 366}.get(
                fold(row.schedule)
            )
            status = (
                "unknown"
                if None in (age_days, max_age_days)
                else "overdue" if age_days > max_age_days else "fresh"
            )
            yield row.datasource, row.schedule, build_date, age_days, max_age_days, status

    def dangling_references(self):
        dangling = set()
        for name, doc in self.manifests.items():
            declared = {
                None,
                *get_object_at(doc, "nodes"),
                *get_object_at(doc, "sources"),
            }
            dangling |= {
                (name, "edge_parent", child, parent)
                for child, parent in edges(doc)
                if parent not in declared
            }
        for name, key, _, table in self.semantic_tables():
            if (name, table) not in self.nodes:
                dangling.add((name, "semantic_table", key, table or ""))
        for name, table, column, *_ in self.mart_column_semantics():
            if (name, table) in self.nodes and column not in (
                None,
                *get_object_at(self.nodes[name, table], "columns"),
            ):
                dangling.add((name, "semantic_column", table, column))
        for (name, key), node in self.published.items():
            schema = text(node, "schema")
            if name in self.descriptors and schema not in (
                None,
                *get_object_at(self.descriptors[name], "meta", "schemas"),
            ):
                dangling.add((name, "model_schema", key, schema))
        return dangling

    def table_pages(self):
        columns_by_table = defaultdict(list)
        for row in sorted(
            self.mart_columns(), key=lambda row: (row.column_index, row.column_name)
        ):
            columns_by_table[row[:2]].append(row)
        for (name, key), node in self.published.items():
            lineage, rows = edges(self.manifests[name]), columns_by_table[name, key]
            yield (
                *(
                    name,
                    key,
                    text(node, "meta", "title") or "",
                    self.inherited(name, key)[0],
                    href(name, node),
                ),
                *([row.column_name for row in rows], [row.data_type for row in rows]),
                sorted({parent for child, parent in lineage if child == key} - {None}),
                sorted({child for child, parent in lineage if parent == key}),
                sorted(
                    {
                        entity[2]
                        for entity in self.members("entities")
                        if entity[:2] == (name, key)
                    }
                    - {None}
                ),
            )

    def tag_facets(self):
        dataset_counts = Counter(
            tag for doc in self.descriptors.values() for tag in set(tags(doc))
        )
        tables = [(name, set(tags(node))) for (name, _), node in self.published.items()]
        for tag in set(dataset_counts).union(*(table_tags for _, table_tags in tables)):
            tagged_tables = [
                (name, table_tags) for name, table_tags in tables if tag in table_tags
            ]
            cooccurrences = Counter(
                other for _, table_tags in tagged_tables for other in table_tags - {tag}
            )
            top_related = min(
                cooccurrences.items(),
                key=lambda item: (-item[1], item[0]),
                default=(None, 0),
            )
            yield tag, dataset_counts[tag], len(tagged_tables), len(
                dict(tagged_tables)
            ), *top_related

    def model_history(self):
        def get_tracked_attrs(upload, key):
            node = at(upload.doc, "nodes", key)
            texts = (
                text(node, "meta", "title") or "",
                text(node, "description"),
                text(node, "config", "materialized"),
            )
            return (
                (*texts, flag(node)) if at(node, "resource_type") == "model" else None
            )

        for name, uploads in self.registered("manifest"):
            uploads = [
                upload for upload in uploads if upload.state in ("ok", "deleted")
            ]
            for key in {key for upload in uploads for key in models(upload.doc)}:
                runs = [
                    (attrs, next(run).uploaded_at)
                    for attrs, run in groupby(
                        uploads, lambda upload: get_tracked_attrs(upload, key)
                    )
                ]
                intervals = [
                    (*attrs, start, end)
                    for (attrs, start), (_, end) in pairwise([*runs, (None, None)])
                    if attrs
                ]
                yield from (
                    (name, key, version, *interval)
                    for version, interval in enumerate(intervals, 1)
                )

    def physical_schema_changes(self):
        for name, uploads in self.registered("catalog"):
            for before, after in pairwise(
                upload for upload in uploads if upload.state == "ok"
            ):
                old, new = column_types(before.doc), column_types(after.doc)
                for column in {column for column, _ in old.items() ^ new.items()}:
                    change = (
                        "added"
                        if column not in old
                        else "dropped" if column not in new else "retyped"
                    )
                    yield after.upload_id, *column, name, after.uploaded_at, change, old.get(
                        column
                    ), new.get(
                        column
                    )

    def monthly_catalog_growth(self):
        def get_month(upload):
            return upload.uploaded_at.date().replace(day=1)

        for month in {
            get_month(upload)
            for uploads in self.history["manifest"].values()
            for upload in uploads
        }:
            histories = (
                [upload for upload in uploads if get_month(upload) <= month]
                for _, uploads in self.registered("manifest")
            )
            docs = [
                uploads[-1].doc
                for uploads in histories
                if uploads and uploads[-1].state == "ok"
            ]
            nodes = [node for doc in docs for node in models(doc).values()]
            column_counts = (len(get_object_at(node, "columns")) for node in nodes)
            yield month, len(docs), len(nodes), sum(map(flag, nodes)), sum(
                column_counts
            )

    def upload_activity(self):
        daily_uploads = defaultdict(list)
        for artifact, _, uploads in self.files():
            for upload in uploads:
                daily_uploads[artifact, upload.uploaded_at.date()].append(upload)
        for key, uploads in daily_uploads.items():
            num_late = sum(
                upload.received_at - upload.uploaded_at > timedelta(hours=1)
                for upload in uploads
            )
            num_deleted = sum(upload.body is None for upload in uploads)
            total_bytes = sum(size(upload.body) or 0 for upload in uploads)
            yield *key, len(uploads), len(
                {upload.datasource for upload in uploads}
            ), num_deleted, num_late, total_bytes

    def upload_bursts(self):
        events = [
            (name, upload.uploaded_at, artifact)
            for artifact, name, uploads in self.files()
            for upload in uploads
        ]
        bursts = []
        for name, uploaded_at, artifact in sorted(events):
            if (
                not bursts
                or bursts[-1][0] != name
                or uploaded_at - bursts[-1][2] > timedelta(minutes=30)
            ):
                bursts.append([name, uploaded_at, uploaded_at, 0, 0, 0])
            bursts[-1][2] = uploaded_at
            bursts[-1][3 + ARTIFACTS.index(artifact)] += 1
        return bursts

    def run_pairs(self):
        for name, manifests in self.history["manifest"].items():
            for manifest in manifests:
                invocation_id = text(manifest.doc, "metadata", "invocation_id")
                for catalog in self.history["catalog"].get(name, []):
                    in_window = abs(
                        manifest.uploaded_at - catalog.uploaded_at
                    ) <= timedelta(hours=1)
                    if (
                        in_window
                        and invocation_id is not None
                        and invocation_id
                        == text(catalog.doc, "metadata", "invocation_id")
                    ):
                        ready_at = max(manifest.uploaded_at, catalog.uploaded_at)
                        yield manifest.upload_id, catalog.upload_id, name, invocation_id, ready_at

    def dataset_report_from_marts(self):
        titles = {row.datasource: row.title for row in self.mart_datasets()}
        nonempty_datasources = {
            name
            for name, doc in self.manifests.items()
            if get_object_at(doc, "nodes") or get_object_at(doc, "sources")
        }
        for name in nonempty_datasources | titles.keys():
            manifest = self.manifests.get(name)
            tables = {
                key: node
                for (datasource, key), node in self.published.items()
                if datasource == name
            }
            licenses = [self.inherited(name, key, "license")[0] for key in tables]
            column_counts = {
                key: len(get_object_at(node, "columns")) for key, node in tables.items()
            }
            upstream_ids = {
                ancestor
                for key in tables
                for ancestor in shortest_path_lengths(edges(manifest), key)
            }
            yield (
                *(name, titles.get(name), len(tables)),
                *(
                    sum(not license_name for license_name in licenses),
                    sorted(set(filter(None, licenses))),
                ),
                *(
                    sum(column_counts.values()),
                    sum(column_counts.values()) + len(tables),
                ),
                sum(
                    1 + column_counts[key]
                    for key, node in tables.items()
                    if href(name, node) is None
                ),
                *(
                    len(get_object_at(manifest, "sources")),
                    len(upstream_ids & get_object_at(manifest, "sources").keys()),
                ),
            )

    def match_entities_by_values(self):
        values_by_column = defaultdict(set)
        domains = defaultdict(set)
        for row in pq.read_table(f"{self.folder}/key_profiles.parquet").to_pylist():
            values = (
                fold(value.strip(WHITESPACE_CHARS)).lstrip("0")
                for value in row["key_values"] or []
                if value
            )
            values_by_column[
                row["datasource"], row["unique_id"], row["column_name"]
            ].update(values)
        for datasource, table, name, expr, _ in self.members("entities"):
            if name is not None:
                domains[name] |= values_by_column[datasource, table, expr] - set(
                    PLACEHOLDERS
                )
        by_cardinality = sorted(domains, key=lambda name: (-len(domains[name]), name))
        for index, name in enumerate(by_cardinality[1:], 1):
            values = domains[name]
            overlaps = [
                len(values & domains[other]) for other in by_cardinality[:index]
            ]
            num_shared = max(overlaps)
            best_match = by_cardinality[overlaps.index(max(overlaps))]
            if num_shared >= max(3, 0.2 * len(values) - 1e-9):
                yield name, best_match, len(values), len(
                    domains[best_match]
                ), num_shared, num_shared / len(values)
