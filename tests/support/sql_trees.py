"""Reference SQL analysis that walks DuckDB's ASTs recursively, independently of how the library parses SQL."""

import json
import re
import sys
from functools import cache

import duckdb
import pyarrow.parquet as pq

from tests.support.plain import (
    at,
    edges,
    get_object_at,
    first,
    fold,
    models,
    plain_catalog,
    text,
)

UNKNOWN = "unknown"
_COMMENT_OR_QUOTED_PATTERN = re.compile(
    r"""--[^\n]*|/\*.*?\*/|'[^']*'|"[^"]*"|`([^`]*)`""", re.S
)

sys.setrecursionlimit(20_000)


@cache
def parse(sql):
    """Return the query's AST, None for blank input, or UNKNOWN for invalid SQL."""
    if not (sql := (sql or "").strip(" \t\r\n\u00a0\u3000")):
        return None
    normalized_sql = _COMMENT_OR_QUOTED_PATTERN.sub(
        lambda match: match[0] if match[1] is None else f'"{match[1]}"', sql
    )
    parsed = json.loads(
        duckdb.execute("select json_serialize_sql(?)", [normalized_sql]).fetchall()[0][
            0
        ]
    )
    return (
        UNKNOWN
        if parsed["error"] or len(parsed["statements"]) != 1
        else parsed["statements"][0]["node"]
    )


def iter_table_paths(tree, ctes=()):
    if isinstance(tree, dict):
        for cte in get_object_at(tree, "cte_map").get("map", []):
            yield from iter_table_paths(cte["value"], ctes)
            ctes = (*ctes, [fold(cte["key"])])
        if (
            tree.get("type") == "BASE_TABLE"
            and list(map(fold, tree["qualified_name"]["path"])) not in ctes
        ):
            yield tuple(tree["qualified_name"]["path"])
        tree = [value for key, value in tree.items() if key != "cte_map"]
    for value in tree if isinstance(tree, list) else ():
        yield from iter_table_paths(value, ctes)


class ReferenceSqlAnalyzer:
    def __init__(self, tables_dir, with_files):
        self.plain = plain_catalog(tables_dir)
        files = (
            pq.read_table(f"{tables_dir}/compiled_files.parquet")
            .sort_by("file_id")
            .to_pylist()
            if with_files
            else []
        )
        self.bodies = {
            (file["datasource"], file["unique_id"]): file["body"] for file in files
        }

    def tree(self, datasource, node_id):
        return parse(
            first(
                self.bodies.get((datasource, node_id)),
                text(self.plain.nodes[datasource, node_id], "compiled_code"),
            )
        )

    def relation(self, datasource, path):
        database, schema, table = (datasource, datasource, *path)[-3:]
        sources = get_object_at(self.plain.manifests[datasource], "sources")
        nodes = get_object_at(self.plain.manifests.get(database), "nodes")
        matches = [
            (datasource, node_id)
            for node_id, source in sources.items()
            if (text(source, "database"), text(source, "schema")) == (database, schema)
            and table in (text(source, "name"), text(source, "identifier"))
        ] or [
            (database, node_id)
            for node_id, node in nodes.items()
            if (text(node, "schema"), text(node, "alias")) == (schema, table)
        ]
        return min(matches) if matches and len(path) in (2, 3) else (None, None)

    def undeclared_dependencies(self):
        for datasource, manifest in self.plain.manifests.items():
            declared_deps = {
                (child, datasource, parent) for child, parent in edges(manifest)
            }
            for node_id in models(manifest):
                if self.tree(datasource, node_id) == UNKNOWN:
                    yield datasource, node_id, "", "invalid_sql", None, None
                for path in set(iter_table_paths(self.tree(datasource, node_id))):
                    if (
                        node_id,
                        *(target := self.relation(datasource, path)),
                    ) not in declared_deps:
                        status = {None: "unknown", datasource: "same_dataset"}.get(
                            target[0], "other_dataset"
                        )
                        yield datasource, node_id, ".".join(path), status, *target

    def column_lineage(self):
        """Yield the origins of each published column.

        Rows are ``(datasource, unique_id, column_name, status, origin_datasource, origin_id, origin_column, distance)``,
        where ``origin_column`` is case-folded.
        """
        for (datasource, node_id), node in self.plain.published.items():
            for column_name in get_object_at(node, "columns"):
                distances = {(datasource, node_id, fold(column_name)): 0}
                for column in (queue := list(distances)):
                    status, upstream_columns = self._step(datasource, *column)
                    if status:
                        yield datasource, node_id, column_name, status, *column, distances[
                            column
                        ]
                    queue += (
                        unvisited := [
                            upstream
                            for upstream in upstream_columns - {UNKNOWN}
                            if upstream not in distances
                        ]
                    )
                    distances |= dict.fromkeys(unvisited, distances[column] + 1)

    @cache
    def _step(self, root_datasource, datasource, node_id, column_name):
        if (
            datasource != root_datasource
            or (datasource, node_id) not in self.plain.nodes
        ):
            return "source" if datasource == root_datasource else "other_dataset", set()
        if self.tree(datasource, node_id) in (None, UNKNOWN):
            return (
                "not_understood" if self.tree(datasource, node_id) else "no_sql"
            ), set()
        upstream_columns = self._owned(
            *self._by_name(
                (datasource, node_id), self.tree(datasource, node_id), column_name, {}
            ),
            column_name,
        )
        return (
            "not_understood"
            if UNKNOWN in upstream_columns
            else None if upstream_columns else "constant"
        ), upstream_columns

    @cache
    def _nearest_relation(self, datasource, node_id, path):
        manifest = self.plain.manifests[datasource]
        qualifiers = dict(zip(("schema", "database"), path[-2::-1]))
        parents = {parent for child, parent in edges(manifest) if child == node_id}
        candidates = [
            (
                candidate_id not in parents,
                text(node, alias_field) != path[-1],
                text(node, "schema") != qualifiers.get("schema"),
                candidate_id,
            )
            for section, alias_field in (("nodes", "alias"), ("sources", "identifier"))
            for candidate_id, node in get_object_at(manifest, section).items()
            if fold(path[-1])
            in (fold(text(node, "name") or ""), fold(text(node, alias_field) or ""))
            and candidate_id != node_id
            and text(node, "resource_type") != "test"
            and all(
                fold(first(text(node, field), part)) == fold(part)
                for field, part in qualifiers.items()
            )
        ]
        return (
            (datasource, min(candidates)[-1])
            if candidates
            else self.relation(datasource, path)
        )

    def _owned(self, explicit_lineage, relations, column_name):
        """Resolve a column name to its upstream columns.

        Explicit select-list matches take precedence. Otherwise the column is attributed to its only candidate relation,
        or to UNKNOWN if it is ambiguous or unresolved.
        """
        if explicit_lineage:
            return set().union(*explicit_lineage)
        if len(relations) > 1:
            relations = {
                (datasource, node_id)
                for datasource, node_id in relations
                if column_name in self._column_names(datasource, node_id)
            }
        return {
            (
                (*min(relations), column_name)
                if len(relations) == 1 and (None, None) not in relations
                else UNKNOWN
            )
        }

    def _column_names(self, datasource, node_id):
        documents = self.plain.manifests.get(datasource), self.plain.catalogs.get(
            datasource
        )
        column_maps = (
            get_object_at(document, section, node_id, "columns")
            for document in documents
            for section in ("nodes", "sources")
        )
        return {fold(name) for columns in column_maps for name in columns}

    def _by_name(self, model, query, column_name, ctes):
        ctes = _extend_cte_scope(query, ctes)
        select = _flatten_set_operations(query)[0]
        explicit_lineage, relations = [], set()
        for position, item in enumerate(select["select_list"]):
            if item["class"] != "STAR":
                if (
                    fold(item.get("alias") or item.get("column_names", [""])[-1])
                    == column_name
                ):
                    explicit_lineage.append(
                        self._by_place(model, query, position, ctes)
                    )
            elif column_name not in map(fold, item.get("exclude_list", [])):
                star_matches = self._in_tables(
                    model,
                    select["from_table"],
                    item.get("relation_name"),
                    column_name,
                    ctes,
                )
                explicit_lineage = explicit_lineage + star_matches[0]
                relations = relations | star_matches[1]
        return explicit_lineage, relations

    def _by_place(self, model, query, position, ctes):
        def find_upstream_columns(tree, select):
            if (
                at(tree, "class") == "COLUMN_REF"
                and fold(tree["column_names"][0]) != "current_date"
            ):
                qualifier, column_name = ["", *map(fold, tree["column_names"])][-2:]
                return self._owned(
                    *self._in_tables(
                        model, select["from_table"], qualifier, column_name, ctes
                    ),
                    column_name,
                )
            if at(tree, "class") == "SUBQUERY":
                return self._by_place(model, tree["subquery"]["node"], 0, ctes)
            children = (
                tree.values()
                if isinstance(tree, dict)
                else tree if isinstance(tree, list) else ()
            )
            return set().union(
                *(find_upstream_columns(child, select) for child in children)
            )

        ctes = _extend_cte_scope(query, ctes)
        return set().union(
            *(
                find_upstream_columns(select["select_list"][position], select)
                for select in _flatten_set_operations(query)
            )
        )

    def _in_tables(self, model, table, qualifier, column_name, ctes):
        if table["type"] == "JOIN":
            left, right = (
                self._in_tables(model, table[side], qualifier, column_name, ctes)
                for side in ("left", "right")
            )
            return left[0] + right[0], left[1] | right[1]
        if (
            table["type"] == "EMPTY"
            or qualifier
            and fold(qualifier) != fold(table.get("alias") or table["table_name"])
        ):
            return [], set()
        if table["type"] == "SUBQUERY":
            return self._by_name(model, table["subquery"]["node"], column_name, ctes)
        path = tuple(table["qualified_name"]["path"])
        if len(path) > 1 or fold(path[0]) not in ctes:
            return [], {self._nearest_relation(*model, path)}
        cte, cte_scope = ctes[fold(path[0])]
        if column_aliases := list(map(fold, cte.get("aliases", []))):
            positions = [
                position
                for position, alias in enumerate(column_aliases)
                if alias == column_name
            ]
            return [
                self._by_place(model, cte["query_node"], position, cte_scope)
                for position in positions
            ], set()
        return self._by_name(model, cte["query_node"], column_name, cte_scope)


def _extend_cte_scope(query, ctes):
    for cte in get_object_at(query, "cte_map").get("map", []):
        ctes = ctes | {fold(cte["key"]): (cte["value"], ctes)}
    return ctes


def _flatten_set_operations(query):
    return (
        [
            branch
            for child in query["children"]
            for branch in _flatten_set_operations(child)
        ]
        if "children" in query
        else [query]
    )
