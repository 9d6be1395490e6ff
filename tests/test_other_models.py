"""The generic components support non-retail schemas with arbitrary column names."""

from starmill.operators.dedup import keep_first, keep_latest
from starmill.operators.dimensions import build_dimension, resolve_key
from starmill.operators.keys import add_surrogate_key
from starmill.operators.merge import merge_into
from starmill.quality import checks
from starmill.quality.gate import enforce
from starmill.quality.profile import profile_columns
from starmill.sources.curated import CuratedZone
from starmill.sources.versioned import VersionedTable
from tests.comparison import rows

TRIPS_SCHEMA = "depot_id string, `km driven` double, `note.text` string"


def test_trips_star_schema_is_built_validated_and_published(spark, frame, tmp_path):
    depots_df = frame(
        "id string, city string", [("west", "Eastwick"), ("east", "Farhaven")]
    )
    trips_df = frame(TRIPS_SCHEMA, [("west", 3.5, "rain"), ("east", 1.0, None)])

    dim_depot = build_dimension(
        depots_df, "depot_sk", {"depot_code": "id", "city": "city"}
    )
    resolved_df = resolve_key(trips_df, "depot_id", dim_depot, "depot_code", "depot_sk")
    fact_trips = add_surrogate_key(resolved_df, "trip_sk", ["km driven"])
    enforce(
        [
            checks.unique(dim_depot, ["depot_code"]),
            checks.row_count(fact_trips, trips_df),
        ]
    )
    zone = CuratedZone(spark, str(tmp_path))
    zone.publish({"dim_depot": dim_depot, "fact_trips": fact_trips})

    assert rows(zone.read("fact_trips")) == [
        (1, "east", 1.0, None, 1),
        (2, "west", 3.5, "rain", 2),
    ]


def test_trips_are_deduplicated_merged_and_profiled(spark, frame, tmp_path):
    trips_df = frame(
        TRIPS_SCHEMA, [("west", 3.5, "rain"), ("west", 9.0, "sun"), ("east", 1.0, None)]
    )
    table = VersionedTable(spark, str(tmp_path))
    table.replace(keep_first(trips_df, ["depot_id"]))
    merge_into(
        table,
        keep_latest(trips_df.filter("depot_id = 'west'"), ["depot_id"], ["km driven"]),
        ["depot_id"],
    )

    assert rows(table.read()) == [("east", 1.0, None), ("west", 9.0, "sun")]
    assert rows(profile_columns(table.read()))[-1] == (
        "note.text",
        2,
        1,
        1,
        "sun",
        "sun",
        "sun",
        1,
        3,
    )
