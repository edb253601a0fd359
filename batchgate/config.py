"""Load configuration: destinations and rules.

Configuration tables are small and fixed in size, so they are read to the
driver once and turned into plan literals.  Data rows never
are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

# Supported field separators: comma, semicolon, tab and pipe.
SEPARATORS = (",", ";", "\t", "|")
IMPORT_TYPES = ("insert", "update", "upsert")
GEOMETRY_SOURCES = ("none", "lonlat", "wkt")
CRITERIA_TYPES = ("not_null", "format", "valid")
# Geometry inputs staged for each geometry source.
GEOMETRY_INPUTS = {"none": (), "lonlat": ("longitude", "latitude"), "wkt": ("wkt",)}


@dataclass(frozen=True)
class Destination:
    """Where a batch may be loaded, how, and with which keys."""

    dest_id: int
    table_schema: str
    table_name: str
    repository: str
    project: str
    import_type: str
    target_fields: tuple[str, ...]
    geometry_source: str
    unique_id_field: str
    duplicate_check_fields: tuple[str, ...]
    primary_key: str = "id"
    geometry_column: str = "geom"
    geometry_kind: str = "POINT"
    srid: int = 4326

    @property
    def geometry_inputs(self) -> tuple[str, ...]:
        return GEOMETRY_INPUTS.get(self.geometry_source, ())

    @property
    def staged_columns(self) -> tuple[str, ...]:
        """Target fields, business key, id field and geometry inputs, without repeats."""
        out: list[str] = []
        for name in (*self.target_fields, *self.duplicate_check_fields, self.unique_id_field, *self.geometry_inputs):
            if name and name not in out:
                out.append(name)
        return tuple(out)

    @property
    def key_within_target_fields(self) -> bool:
        return all(k in self.target_fields for k in self.duplicate_check_fields)


@dataclass(frozen=True)
class Rule:
    """A SQL condition that good rows satisfy; a row breaks it only when it is false."""

    rule_id: int
    target_table_schema: str
    target_table_name: str
    repository: str | None
    project: str | None
    criteria_type: str
    code: str
    label: str
    description: str | None
    condition: str
    join_table: str | None = None

    @property
    def shown_text(self) -> str:
        return self.description if self.description not in (None, "") else self.label

    def applies_to(self, dest: Destination) -> bool:
        return (
            self.target_table_schema == dest.table_schema
            and self.target_table_name == dest.table_name
            and (self.repository is None or self.repository == dest.repository)
            and (self.project is None or self.project == dest.project)
        )


def load_destinations(df: DataFrame) -> list[Destination]:
    """Destinations from a ``load_targets``-shaped DataFrame, ordered by id."""
    out = []
    for r in df.collect():
        d = r.asDict()
        out.append(
            Destination(
                dest_id=int(d["dest_id"]),
                table_schema=d["table_schema"],
                table_name=d["table_name"],
                repository=d["repository"],
                project=d["project"],
                import_type=d["import_type"],
                target_fields=tuple(d["target_fields"] or ()),
                geometry_source=d["geometry_source"],
                unique_id_field=d["unique_id_field"],
                duplicate_check_fields=tuple(d["duplicate_check_fields"] or ()),
                primary_key=d.get("primary_key") or "id",
                geometry_column=d.get("geometry_column") or "geom",
                geometry_kind=d.get("geometry_kind") or "POINT",
                srid=int(d["srid"]) if d.get("srid") is not None else 4326,
            )
        )
    return sorted(out, key=lambda x: x.dest_id)


def load_rules(df: DataFrame) -> list[Rule]:
    """Rules from a ``load_rules``-shaped DataFrame, in evaluation order."""
    out = []
    for r in df.collect():
        d = r.asDict()
        out.append(
            Rule(
                rule_id=int(d["rule_id"]),
                target_table_schema=d["target_table_schema"],
                target_table_name=d["target_table_name"],
                repository=d["repository"],
                project=d["project"],
                criteria_type=d["criteria_type"],
                code=d["code"],
                label=d["label"],
                description=d["description"],
                condition=d["condition"],
                join_table=d.get("join_table"),
            )
        )
    return sorted(out, key=lambda x: x.rule_id)
