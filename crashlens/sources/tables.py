"""The crash-records tables: names, typed schemas and Parquet loading.

Tables are opened lazily: building an analysis only reads Parquet footers, and
Catalyst prunes each scan to the columns and rows the plan needs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The six extracts the crash report loads, in the order it names them.
REPORT_TABLES = ("units", "primary_person", "charges", "damages", "endorsements", "restrictions")
# All crash tables, including the versioned crash reports.
CRASH_TABLES = ("crash_reports",) + REPORT_TABLES

_S, _I, _L, _D, _TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "crash_reports": _schema(
        ("CRASH_ID", _L), ("VERSION_NBR", _I), ("CRASH_TS", _TS), ("REPORTED_AT", _TS),
        ("CNTY_ID", _I), ("RPT_STREET_NAME", _S), ("LATITUDE", _D), ("LONGITUDE", _D),
        ("SPEED_LIMIT", _I), ("WTHR_COND_ID", _S), ("LIGHT_COND_ID", _S)),
    "units": _schema(
        ("CRASH_ID", _L), ("UNIT_NBR", _I), ("UNIT_DESC_ID", _S), ("VEH_PARKED_FL", _S),
        ("VEH_HNR_FL", _S), ("VEH_LIC_STATE_ID", _S), ("VIN", _S), ("VEH_MOD_YEAR", _I),
        ("VEH_COLOR_ID", _S), ("VEH_MAKE_ID", _S), ("VEH_MOD_ID", _S), ("VEH_BODY_STYL_ID", _S),
        ("OWNR_ZIP", _S), ("FIN_RESP_TYPE_ID", _S), ("VEH_DMAG_SCL_1_ID", _S),
        ("VEH_DMAG_SCL_2_ID", _S), ("CONTRIB_FACTR_1_ID", _S), ("CONTRIB_FACTR_2_ID", _S),
        ("CONTRIB_FACTR_P1_ID", _S), ("TOT_INJRY_CNT", _I), ("DEATH_CNT", _I)),
    "primary_person": _schema(
        ("CRASH_ID", _L), ("UNIT_NBR", _I), ("PRSN_NBR", _I), ("PRSN_TYPE_ID", _S),
        ("PRSN_INJRY_SEV_ID", _S), ("PRSN_AGE", _I), ("PRSN_ETHNICITY_ID", _S),
        ("PRSN_GNDR_ID", _S), ("PRSN_AIRBAG_ID", _S), ("DRVR_LIC_TYPE_ID", _S),
        ("DRVR_LIC_STATE_ID", _S), ("DRVR_LIC_CLS_ID", _S), ("DRVR_ZIP", _S)),
    "charges": _schema(
        ("CRASH_ID", _L), ("UNIT_NBR", _I), ("PRSN_NBR", _I), ("CHARGE", _S), ("CITATION_NBR", _S)),
    "damages": _schema(("CRASH_ID", _L), ("DAMAGED_PROPERTY", _S)),
    "endorsements": _schema(("CRASH_ID", _L), ("UNIT_NBR", _I), ("DRVR_ENDORS_ID", _S)),
    "restrictions": _schema(("CRASH_ID", _L), ("UNIT_NBR", _I), ("DRVR_RESTRIC_ID", _S)),
}

# Key columns of the tables that link to a unit or a person.
CRASH = "CRASH_ID"
UNIT_KEY = ("CRASH_ID", "UNIT_NBR")
PERSON_KEY = ("CRASH_ID", "UNIT_NBR", "PRSN_NBR")


def table_path(tables_dir: str, name: str) -> str:
    """Location of one table in a folder holding ``<name>.parquet`` per table."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, as_stored: bool = False) -> DataFrame:
    """Reads one table from a tables folder.

    Known tables are read with their declared schema, which binds columns by
    name, fixes their types and spares the footer-reading job that schema
    inference would start; columns outside the schema are not read.  With
    ``as_stored`` every stored column is read, as profiles of the raw extracts
    need.
    """
    path = table_path(tables_dir, name)
    if name in SCHEMAS and not as_stored:
        return spark.read.schema(SCHEMAS[name]).parquet(path)
    return spark.read.parquet(path)


class Tables(Mapping[str, DataFrame]):
    """A read-only name-to-DataFrame mapping; each table is opened on first use."""

    def __init__(self, loader, names: Iterable[str]):
        self._loader = loader
        self._names = tuple(names)
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._cache:
            self._cache[name] = self._loader(name)
        return self._cache[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def open_tables(spark: SparkSession, tables_dir: str, names: Iterable[str] = CRASH_TABLES,
                as_stored: bool = False) -> Tables:
    """Opens the crash tables stored as Parquet under ``tables_dir``."""
    return Tables(lambda n: read_table(spark, tables_dir, n, as_stored), names)


def from_frames(frames: Mapping[str, DataFrame]) -> Tables:
    """Wraps DataFrames already in hand, e.g. tables read from CSV or built by a test."""
    return Tables(lambda n: frames[n], frames.keys())


def empty_tables(spark: SparkSession, names: Iterable[str] = CRASH_TABLES) -> Tables:
    """Empty tables with the standard schemas."""
    return Tables(lambda n: spark.createDataFrame([], SCHEMAS[n]), names)
