"""The input tables and their schemas.

Each table is stored in the data directory as ``<name>.parquet``, either a single file or a
directory. Schemas are declared explicitly, so opening a table does not trigger a Spark job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.sources.files import list_data_files
from blotter.sources.storage import Folder, join_path

OFFENCES = (
    "murder",
    "kidnapping",
    "dacoity",
    "robbery",
    "burglary",
    "theft",
    "riots",
    "cheating",
    "arson",
    "other_ipc_crimes",
)
PROPERTY_OFFENCES = ("dacoity", "robbery", "burglary", "theft")

# Places of occurrence, as named in each year's table. Both tables also have a "total" place.
PLACES_2013 = (
    "residential_premises",
    "highways",
    "river_and_sea",
    "railways",
    "banks",
    "commercial_establishments",
    "other_places",
)
PLACES_2014 = (
    "residence",
    "highways",
    "riverorsea",
    "railways",
    "religious_places",
    "atm",
    "bank",
    "commest",
    "otherplaces",
)
ALL_PLACES = "total"

# The district extracts, in publication order.
DISTRICT_EXTRACTS = (
    "district_crimes_2001_2012",
    "district_crimes_2013",
    "district_crimes_2014",
)


def _build_place_columns_2013() -> dict[str, str]:
    places = (*PLACES_2013, ALL_PLACES)
    return {
        f"{place}_{offence}": "int" for place in places for offence in PROPERTY_OFFENCES
    }


def _build_place_columns_2014() -> dict[str, str]:
    columns = {}
    for place in (*PLACES_2014, ALL_PLACES):
        for offence in PROPERTY_OFFENCES:
            columns[f"{place}_{offence}_cases"] = "int"
            columns[f"{place}_{offence}_value"] = (
                "double" if offence == "burglary" else "bigint"
            )
    return columns


COLUMN_TYPES = {
    "district_crimes_2001_2012": {
        "state_ut": "string",
        "district": "string",
        "year": "int",
        **dict.fromkeys(OFFENCES, "int"),
        "total_ipc_crimes": "string",
    },
    "district_crimes_2013": {
        "state_ut": "string",
        "year": "int",
        "district": "string",
        "total_ipc_crimes": "bigint",
        **dict.fromkeys(OFFENCES, "int"),
    },
    "district_crimes_2014": {
        "states_uts": "string",
        "district": "string",
        "year": "string",
        **dict.fromkeys(sorted(OFFENCES), "int"),
        "total_cognizable_ipc_crimes": "string",
        "remarks": "string",
    },
    "extract_files": {
        "file_id": "bigint",
        "file_name": "string",
        "received_at": "timestamp_ntz",
        "content": "string",
    },
    "district_returns": {
        "return_id": "bigint",
        "state": "string",
        "district": "string",
        "year": "int",
        "total_ipc_crimes": "bigint",
        "filed_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
    "state_coords": {"state_key": "string", "lat": "double", "lon": "double"},
    "place_crimes_2013": {
        "state_ut": "string",
        "year": "int",
        **_build_place_columns_2013(),
    },
    "place_crimes_2014": {
        "states_uts": "string",
        "year": "int",
        **_build_place_columns_2014(),
    },
    "firearm_murders": {
        "area_name": "string",
        "year": "int",
        "victims_by_fire_arms": "int",
        "victims_by_licensed_arms": "string",
        "victims_by_unlicensed_arms": "string",
    },
}


def get_table_schema(name: str) -> str:
    """Return the schema of an input table as a DDL string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in COLUMN_TYPES[name].items()
    )


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table under ``data_dir``."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(get_table_schema(name)).parquet(
        get_table_path(data_dir, name)
    )


def get_table_bytes(spark: SparkSession, data_dir: str, *names: str) -> int:
    """Return the total file size of the given input tables, in bytes."""
    return sum(
        Folder(spark, get_table_path(data_dir, name)).usage()[1] for name in names
    )


def compute_table_fingerprint(spark: SparkSession, data_dir: str, *names: str) -> int:
    """Hash the tables' file metadata to detect added, removed or rewritten files."""
    files = list_data_files(spark, *(get_table_path(data_dir, name) for name in names))
    file_hash_expr = (
        "xxhash64(substring_index(path, '/', -1), length, modificationTime)"
    )
    return files.selectExpr(f"bit_xor({file_hash_expr})").first()[0] or 0
