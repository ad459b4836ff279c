"""Resolve column references through one dataset's SELECTs, given their SQL outline with all table names resolved.

``SELECT *`` over a stored table can expose any column, declared or not. Stars are therefore never expanded: a column
name is resolved against them lazily, only when the lineage traversal needs it.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ASCII_LOWERCASE_TABLE = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}

Relation = tuple[str, str]


class ColumnRef(NamedTuple):
    """A column reference as written in the SQL. ``relation`` is None if it is unresolvable or not yet resolved."""

    relation: Relation | None
    path: tuple[str, ...]


class Star(NamedTuple):
    """A ``*`` over a relation and any relations unioned with it, minus the ``excluded`` columns."""

    relations: tuple[Relation | None, ...]
    excluded: frozenset[str] = frozenset()


class SelectItem(NamedTuple):
    name: str | None
    reads: frozenset[ColumnRef]


Projection = list[SelectItem | Star]

_UNKNOWN_REFS = frozenset([ColumnRef(None, ())])
_UNKNOWN_PROJECTION = [Star((None,))]


def fold(name: str) -> str:
    return name.translate(_ASCII_LOWERCASE_TABLE)


def get_relation(table: dict) -> Relation | None:
    return (
        None
        if table["target_id"] is None
        else (table["target_datasource"], table["target_id"])
    )


class ColumnLineageResolver:
    """Resolves one model's columns from its ``items`` and ``tables`` and each relation's case-folded column names."""

    def __init__(
        self,
        items: list[dict],
        tables: list[dict],
        known_columns: dict[Relation, set[str]],
    ):
        self._known = known_columns
        self._tables, self._shapes = defaultdict(list), {}
        blocks = defaultdict(lambda: defaultdict(list))
        for table in tables:
            self._tables[table["scope"]].append(table)
        for item in items:
            blocks[item["block"]][item["scope"]].append(item)
        # Sort by end position so that subqueries and CTEs are resolved before the block that uses them.
        for block, scopes in sorted(
            blocks.items(),
            key=lambda entry: next(iter(entry[1].values()))[0]["block_end"],
        ):
            for scope_items in scopes.values():
                projection = self._select(scope_items)
                operator = scope_items[0]["operator"]
                if operator is None:
                    self._shapes[block] = projection
                elif operator != "except":
                    self._shapes[block] = self._stacked(
                        self._shape(block), projection, scope_items[0]["by_name"]
                    )

    def reads(self, name: str) -> frozenset[ColumnRef]:
        """Return the input columns of the output column with this case-folded name. A constant has none."""
        return self._find(name, self._shape(0), _UNKNOWN_REFS)

    def _shape(self, block: int) -> Projection:
        return self._shapes.get(block, _UNKNOWN_PROJECTION)

    def _select(self, items: list[dict]) -> Projection:
        tables = [
            (table["qualifier"], self._table_shape(table))
            for table in self._tables[items[0]["scope"]]
        ]

        def get_columns_in_scope(qualifiers: tuple[str, ...] | list[str]) -> Projection:
            return [
                col
                for name, columns in tables
                if not qualifiers or name == fold(qualifiers[-1])
                for col in columns
            ]

        def resolve_ref(ref: ColumnRef) -> frozenset[ColumnRef]:
            """Resolve a reference in this scope, deferring it to the enclosing SELECT if no table can provide it."""
            if ref.relation or not ref.path:
                return frozenset([ref])
            return self._find(
                ref.path[-1], get_columns_in_scope(ref.path[:-1]), frozenset([ref])
            )

        projection: Projection = []
        for item in items:
            if item["star"] is None:
                subquery_refs = (
                    ref
                    for block in item["subqueries"]
                    for ref in _first_column_refs(self._shape(block))
                )
                refs = [
                    *(ColumnRef(None, tuple(path)) for path in item["reads"]),
                    *subquery_refs,
                ]
                projection.append(
                    SelectItem(item["name"], frozenset().union(*map(resolve_ref, refs)))
                )
            elif item["excluded"] is None:
                projection += _UNKNOWN_PROJECTION
            else:
                projection += _exclude_columns(
                    get_columns_in_scope(item["star"]) or _UNKNOWN_PROJECTION,
                    frozenset(item["excluded"]),
                )
        return projection

    def _table_shape(self, table: dict) -> Projection:
        projection = (
            [Star((get_relation(table),))]
            if table["inner_block"] is None
            else self._shape(table["inner_block"])
        )
        aliases = table["renamed"] or []
        num_positional = _count_positional_columns(projection)
        columns = [
            SelectItem(
                name, projection[i].reads if i < num_positional else _UNKNOWN_REFS
            )
            for i, name in enumerate(aliases)
        ]
        return columns + projection[min(len(aliases), num_positional) :]

    def _find(
        self, raw_name: str, projection: Projection, default: frozenset[ColumnRef]
    ) -> frozenset[ColumnRef]:
        """Resolve a name to matching select items, else to the only star, else to the only star known to contain it."""
        name = fold(raw_name)
        if matches := [
            col.reads
            for col in projection
            if isinstance(col, SelectItem) and col.name == name
        ]:
            return frozenset().union(*matches)
        stars = {
            col.relations
            for col in projection
            if isinstance(col, Star) and name not in col.excluded
        }
        if not stars:
            return default
        if len(stars) > 1:
            stars = {
                relations
                for relations in stars
                if name in self._known.get(relations[0], ())
            }
        if len(stars) != 1:
            return _UNKNOWN_REFS
        first, *rest = stars.pop()
        # UNION matches by position, so a later relation known to lack this name supplies a different, unknown column.
        input_relations = [
            first,
            *(
                other if name in (self._known.get(other) or [name]) else None
                for other in rest
            ),
        ]
        return frozenset(
            ColumnRef(relation, (raw_name,) if relation else ())
            for relation in input_relations
        )

    def _stacked(
        self, left: Projection, right: Projection, by_name: bool
    ) -> Projection:
        """Return the projection of a union. Columns that stars prevent from being aligned are partly unresolved."""
        if by_name:
            names = dict.fromkeys(
                col.name
                for col in left + right
                if isinstance(col, SelectItem) and col.name
            )
            items = [
                SelectItem(
                    n,
                    self._find(n, left, frozenset())
                    | self._find(n, right, frozenset()),
                )
                for n in names
            ]
            return items + _UNKNOWN_PROJECTION
        same_layout = list(map(type, left)) == list(map(type, right))
        num_aligned = (
            len(left)
            if same_layout
            else min(_count_positional_columns(left), _count_positional_columns(right))
        )
        return [
            _union_column(col, right[i] if i < num_aligned else None)
            for i, col in enumerate(left)
        ]


def _count_positional_columns(projection: Projection) -> int:
    """Count the columns with a known position, i.e. those before the first star."""
    return next(
        (i for i, col in enumerate(projection) if isinstance(col, Star)),
        len(projection),
    )


def _first_column_refs(projection: Projection) -> frozenset[ColumnRef]:
    return (
        projection[0].reads if _count_positional_columns(projection) else _UNKNOWN_REFS
    )


def _exclude_columns(
    projection: Projection, names: frozenset[str]
) -> Iterator[SelectItem | Star]:
    for col in projection:
        if isinstance(col, Star):
            yield Star(col.relations, col.excluded | names)
        elif col.name not in names:
            yield col


def _union_column(
    left: SelectItem | Star, right: SelectItem | Star | None
) -> SelectItem | Star:
    if isinstance(left, SelectItem):
        return SelectItem(
            left.name, left.reads | (_UNKNOWN_REFS if right is None else right.reads)
        )
    return Star(
        left.relations + ((None,) if right is None else right.relations), left.excluded
    )
