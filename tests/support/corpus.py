"""Generate a small upload log that covers the edge cases the input format allows.

All data is synthetic, and the malformed bodies are intentional. Names are drawn from short lists so that
ids, columns and entities collide frequently.
"""

import json
import random
from datetime import date

from tests.support.tables import upload, write_tables

DATASOURCES = [
    *(f"ds{number}" for number in range(24)),
    "DS1",
    "a b%20c",
    "_hidden",
    "統計",
    "it's",
    "a.b",
    "x[1]*",
]
NAMES = [
    "city",
    "city_stats",
    "stg_city",
    "sales",
    "Sales",
    "人口",
    "a/b",
    "a",
    "😀",
    "～",
    "z_9",
]
COLUMNS = [
    "id",
    "ID",
    "city_code",
    "b/id",
    "amount",
    "Émile",
    "émile",
    "年度",
    "a.b",
    "",
    " id",
    "at",
    "😀",
    "～",
]
SCHEMA_NAMES = ["main", "Main", "a.b", "", "統計"]
TYPES = ["VARCHAR", "varchar", "INTEGER", "DATE", "", " \u3000"]
LICENSES = ["MIT", "mit", "CC0", ""]
TEXTS = [
    "",
    " \u3000\t",
    "It's; -- fine\n",
    "東京都の人口",
    "の",
    "Café CITY_code 100%",
    "city sales 😀",
    "ａｂｃ.*",
    "x",
]
TAGS = ["geo", "Geo", "統計", "", "open data", 7, None]
ENTITIES = [
    "city",
    "city",
    "city",
    "City",
    "year",
    "shop",
    "人",
    *(f"rare{number}" for number in range(30)),
]
FLAGS = [True, True, True, "YES", "t", 1, False, "no", 0, "on", " true", 1.0, 2]
INDEXES = [1, 2, 3, "3", "-1", "007", 3.0, "n/a", "+1", " 2", 2**31 - 1, 2**31, "2\n"]
TIMES = [
    "2025-12-31T23:59:59Z",
    "2025-12-25T00:00:00.5Z",
    "2024-02-29T10:00:00Z",
    "2025-02-30T00:00:00Z",
]
TIMES += [
    "2025-12-31T24:00:00Z",
    "2025-12-31 10:00:00",
    "2026-01-05T00:00:00Z",
    "2025-12-31T00:00:00Z\n",
]
MALFORMED_JSON = [
    None,
    "",
    " ",
    "[]",
    "null",
    "<html>502</html>",
    '{"nodes": {"a": {}}',
    "{} {}",
    '{"nodes": {}} x',
]
MALFORMED_TOML = [
    None,
    "",
    "[]",
    "<html>502</html>",
    '[meta]\ntitle = "cut',
    "a = 1\na = 2",
]
PHRASES = [
    None,
    "",
    " \u3000",
    "city",
    "CITY  code",
    "code city",
    "の",
    "京都",
    "100%",
    "_",
    ".*",
    "é",
    "É",
    "😀",
    "x y",
]
# Minutes since June 1. Covers ties, values near the gap thresholds, and both sides of month ends and the December cutoff.
MINUTES = [
    0,
    0,
    30,
    60,
    60.01,
    91,
    43_199.9,
    43_200,
    150_000,
    263_519,
    263_520,
    263_550,
    280_000,
]
DELAYS = [0, 0, 1, 60, 61, 200_000]
_MISSING = object()


def write_edge_case_corpus(output_dir, seed=3):
    """Write the edge-case input tables and return their directory."""
    generator = _ArtifactGenerator(seed)
    uploads = {"manifest": [], "catalog": [], "descriptor": []}
    for datasource in DATASOURCES:
        model_ids = [
            f"model.{generator.choice([datasource, datasource, 'shared'])}.{name}"
            for name in generator.sample(NAMES, 7)
        ]
        for artifact, rows in uploads.items():
            num_versions = (
                12
                if datasource == "ds0"
                else generator.choice([0, 1, 1, 2, 2, 3, 3, 4])
            )
            for body in generator.versions(artifact, model_ids, num_versions):
                row = upload(
                    datasource,
                    body,
                    generator.choice(MINUTES),
                    generator.choice(DELAYS),
                )
                rows.extend([row] * generator.choice([1, 1, 1, 2]))
    for rows in uploads.values():
        generator.shuffle(rows)
    registry = [
        *(name for name in DATASOURCES if name not in ("DS1", "ds23")),
        "ds0",
        "ds2",
        "silent",
    ]
    key_values = [None, " ", "0", "N/A", "007", "K1 ", "k1", *map(str, range(60))]
    keys = (
        (source, f"model.{source}.{name}", column)
        for source in DATASOURCES
        for name in NAMES
        for column in COLUMNS
    )
    profiles = [
        (*key, generator.some(key_values, 9) or None)
        for key in keys
        for _ in range(generator.randint(0, 2))
    ]
    return write_tables(
        output_dir, registry, PHRASES + PHRASES[3:5], profiles=profiles, **uploads
    )


def to_toml(value):
    """Serialize a value as inline TOML."""
    if isinstance(value, dict):
        return "{" + ", ".join(_to_toml_assignments(value)) + "}"
    if isinstance(value, list):
        return (
            "[" + ", ".join(to_toml(item) for item in value if item is not None) + "]"
        )
    return (
        value.isoformat()
        if isinstance(value, date)
        else json.dumps(value, ensure_ascii=False)
    )


def _to_toml_assignments(table):
    return [
        f"{to_toml(key)} = {to_toml(item)}"
        for key, item in table.items()
        if item is not None
    ]


class _ArtifactGenerator(random.Random):
    def versions(self, artifact, model_ids, num_versions):
        """Yield successive artifact bodies, each retaining most nodes from the previous version."""
        previous_nodes = {}
        for _ in range(num_versions):
            document = getattr(self, artifact)(model_ids)
            if isinstance(document.get("nodes"), dict):
                document["nodes"].update(
                    {
                        key: node
                        for key, node in previous_nodes.items()
                        if self.random() < 0.6
                    }
                )
                previous_nodes = document["nodes"]
            if self.random() < 0.15:
                yield self.choice(
                    MALFORMED_TOML if artifact == "descriptor" else MALFORMED_JSON
                )
            elif artifact == "descriptor":
                yield "\r\n".join(["# settings", *_to_toml_assignments(document)])
            else:
                yield json.dumps(
                    document,
                    ensure_ascii=self.random() < 0.5,
                    indent=self.choice([None, 1]),
                ) + "\n"

    def fields(self, **values):
        """Build a dict in which a few random fields are missing, null or of the wrong type."""
        anomalies = [
            _MISSING,
            _MISSING,
            None,
            None,
            2020,
            2.5,
            False,
            "text",
            [],
            ["x"],
            {},
            {"k": "é"},
        ]
        mutated = {
            key: self.choice(anomalies) if self.random() < 0.1 else value
            for key, value in values.items()
        }
        return {key: value for key, value in mutated.items() if value is not _MISSING}

    def some(self, values, max_count):
        return self.choices(values, k=self.randint(0, max_count))

    def terms(self):
        return {
            name: self.choice(LICENSES)
            for name in self.some(["license", "license_url", "source_url"], 3)
        }

    def column_names(self):
        return self.choice([self.some(COLUMNS, 6), COLUMNS[:7] + self.some(COLUMNS, 3)])

    def manifest(self, model_ids):
        source_ids = [
            "source.raw.a",
            "source.raw.b",
            self.choice(["source.raw.c", model_ids[0]]),
        ]
        parents = [*model_ids, *source_ids, *source_ids, "unknown", None, 5]
        return self.fields(
            metadata=self.run(),
            nodes=self.fields(
                **{
                    key: self.node()
                    for key in self.sample(model_ids, self.choice([0, 5, 6, 7, 7]))
                }
            ),
            sources=self.fields(**{key: self.source() for key in source_ids}),
            parent_map=self.fields(
                **{key: self.some(parents, 3) for key in [*model_ids, "unknown"]}
            ),
            semantic_models=self.fields(
                **{
                    f"sm.{n}": self.semantic_model(model_ids)
                    for n in range(self.randint(0, 4))
                }
            ),
        )

    def run(self):
        return self.fields(
            dbt_version="1.9",
            generated_at=self.choice(TIMES),
            invocation_id=self.choice("aaab"),
        )

    def node(self):
        meta = self.fields(
            title=self.choice(TEXTS),
            published=self.choice(FLAGS),
            tags=self.some(TAGS, 4),
            **self.terms(),
        )
        return self.fields(
            resource_type=self.choice(["model"] * 5 + ["test", "seed", "Model"]),
            name=self.choice(NAMES),
            schema=self.choice(SCHEMA_NAMES),
            database="lake",
            alias="other",
            access="public",
            description=self.choice(TEXTS),
            original_file_path="models/a.sql",
            compiled_code=self.choice(["\u3000", "\n", "\u00a0 select 1;\t\u2003"]),
            config=self.fields(
                materialized=self.choice(["view", "table"]), enabled=True
            ),
            tags=["top-level"],
            meta=meta,
            depends_on={"nodes": ["b"], "macros": []},
            refs=[{"name": "a"}],
            sources=[["raw", "a"]],
            fqn=["p", "q"],
            columns=self.fields(
                **{name: self.declared_column() for name in self.column_names()}
            ),
        )

    def declared_column(self):
        meta = self.fields(title=self.choice(TEXTS))
        constraints = [{"type": "not_null"}]
        return self.fields(
            description=self.choice(TEXTS),
            data_type=self.choice(TYPES),
            meta=meta,
            constraints=constraints,
        )

    def source(self):
        keys = ("source_name", "name", "schema", "description", "identifier", "loader")
        text_fields = {key: self.choice(NAMES) for key in keys}
        database = self.choice([*DATASOURCES, *["lake"] * 30])
        return self.fields(
            database=database,
            meta={"tags": ["inner"]},
            tags=self.some(TAGS, 2),
            **text_fields,
        )

    def semantic_model(self, model_ids):
        relation = self.fields(
            alias=self.choice(model_ids).split(".")[-1],
            schema_name="main",
            database="lake",
        )
        members = {
            key: self.some([self.member() for _ in range(5)], 3)
            for key in ("entities", "dimensions", "measures")
        }
        return self.fields(
            name="a name",
            description=self.choice(TEXTS),
            node_relation=relation,
            **members,
        )

    def member(self):
        if self.random() < 0.05:
            return self.choice([None, "text"])
        return self.fields(
            name=self.choice(ENTITIES),
            type=self.choice(["primary", "foreign", "foreign", "unique", "Primary"]),
            agg="sum",
            expr=self.choice([None, "id\n", "sum(x)", *COLUMNS[:5], *COLUMNS]),
            description=self.choice(TEXTS),
        )

    def catalog(self, model_ids):
        def make_column():
            return self.fields(type=self.choice(TYPES), index=self.choice(INDEXES))

        def make_table():
            return self.fields(
                columns=self.fields(
                    **{name: make_column() for name in self.column_names()}
                )
            )

        nodes = self.fields(
            **{key: make_table() for key in self.sample([*model_ids, "undeclared"], 6)}
        )
        return self.fields(
            metadata=self.run(), nodes=nodes, sources={"source.raw.a": make_table()}
        )

    def descriptor(self, model_ids):
        schemas = {
            name: self.fields(title=self.choice(TEXTS), **self.terms())
            for name in self.some(SCHEMA_NAMES, 4)
        }
        meta = self.fields(
            title=self.choice([*TEXTS, date(2025, 1, 2)]),
            description=self.choice(TEXTS),
            cover="🗾",
            repository_url="https://code.example/a",
            schedule=self.choice(
                ["daily", "Weekly", "monthly", "yearly", "daily ", "hourly"]
            ),
            tags=self.some(TAGS, 3),
            schemas=self.fields(**schemas),
            **self.terms(),
        )
        default_target = self.fields(
            public_url=self.choice(["", "https://data.example/"])
        )
        return self.fields(
            meta=meta,
            targets=self.fields(
                default=default_target, local={"public_url": "http://l.example"}
            ),
        )
