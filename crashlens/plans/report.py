"""The crash report: run the standard analyses and write their answers.

A report run validates the selection first, builds only the chosen analyses,
and writes each table answer to its own CSV folder and the scalar answers to
one answer sheet.  Only the chosen outputs are replaced; outputs of other
analyses are left as they are.  Each output is one Spark job, and nothing is
collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.plans import analyses as A
from crashlens.plans.quality import distinct_rows
from crashlens.sources.csv import read_answer, write_csv
from crashlens.sources.tables import REPORT_TABLES, SCHEMAS, Tables, from_frames

Frames = Mapping[str, DataFrame]

SHEET_NAME = "single_value_answers"
SHEET_SCHEMA = T.StructType([T.StructField("Analysis No.", T.IntegerType()),
                             T.StructField("description", T.StringType()),
                             T.StructField("value", T.LongType())])


EXTRACTS_NAME = "extract_rows"
EXTRACTS_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("rows", T.LongType())])


def extract_rows(t: Tables) -> DataFrame:
    """Rows per loaded extract, all six included: a record of what a report run read."""
    parts = [t[name].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name in REPORT_TABLES if name in t]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def answer_path(out_dir: str, number: int) -> str:
    return f"{out_dir.rstrip('/')}/analysis_{number}"


def sheet_path(out_dir: str) -> str:
    return f"{out_dir.rstrip('/')}/{SHEET_NAME}"


def parse_selection(selection: str | Iterable[int]) -> list[int]:
    """Analysis numbers from 'all' (any case) or a list such as '4, 6,7'.

    Numbers keep the order in which they are first named; repeats run once.
    Anything other than whole numbers 1 to 10 raises ``ValueError``.
    """
    if isinstance(selection, str):
        text = selection.strip()
        if text.lower() == "all":
            return list(A.ANALYSES)
        items = [s.strip() for s in text.split(",")]
        if not text or not all(s.isdigit() for s in items):
            raise ValueError(f"not a selection of analyses: {selection!r}")
        numbers = [int(s) for s in items]
    else:
        numbers = list(selection)
    bad = [n for n in numbers if n not in A.ANALYSES]
    if bad:
        raise ValueError(f"unknown analyses {bad}; choose from 1 to 10")
    return list(dict.fromkeys(numbers))


def scalar_answers(t: Tables, numbers: Sequence[int], with_description: bool = True) -> DataFrame:
    """One row per scalar analysis in ``numbers``, in that order:
    analysis_no, (description,) value.  Values are 0 when nothing qualifies."""
    parts = []
    for i, n in enumerate(x for x in numbers if x in A.SCALAR_ANALYSES):
        fn, text, _ = A.ANALYSES[n]
        cols = [F.lit(i).alias("_order"), F.lit(n).cast("int").alias("analysis_no")]
        if with_description:
            cols.append(F.lit(text).alias("description"))
        parts.append(fn(t).select(*cols, F.col("value").cast("long").alias("value")))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("_order").drop("_order")


def run_report(t: Tables, out_dir: str, selection: str | Iterable[int] = "all") -> DataFrame | None:
    """Runs the selected analyses and writes their answers under ``out_dir``.

    Table answers go to ``analysis_<n>``; the scalar answers of the selection
    go to ``single_value_answers`` with the header ``Analysis No.,description,value``.
    No answer sheet is written when no scalar analysis is selected.  A run of all
    analyses also writes ``extract_rows``, the row count of each of the six extracts.  Returns
    the answer sheet as read back (columns analysis_no, description, value),
    or None when none was written.
    """
    numbers = parse_selection(selection)
    # Every table the report loads must carry the columns its schema names.
    for name in REPORT_TABLES:
        if name in t:
            missing = set(SCHEMAS[name].fieldNames()) - set(t[name].columns)
            if missing:
                raise ValueError(f"{name} lacks columns {sorted(missing)}")
    outputs = []
    if set(numbers) == set(A.ANALYSES):
        outputs.append((extract_rows(t), f"{out_dir.rstrip('/')}/{EXTRACTS_NAME}"))
    for n in numbers:
        fn, _, scalar = A.ANALYSES[n]
        if not scalar:
            outputs.append((fn(t), answer_path(out_dir, n)))
    sheet = scalar_answers(t, numbers)
    if sheet is not None:
        outputs.append((sheet.withColumnRenamed("analysis_no", "Analysis No."), sheet_path(out_dir)))
    # The outputs are independent Spark jobs; submitting them together lets the
    # scheduler overlap their stages instead of idling between small jobs.
    with ThreadPoolExecutor(max_workers=min(4, len(outputs))) as pool:
        for done in [pool.submit(write_csv, df, path, True) for df, path in outputs]:
            done.result()
    if sheet is None:
        return None
    return read_sheet(sheet.sparkSession, out_dir)


def read_sheet(spark: SparkSession, out_dir: str) -> DataFrame:
    return (read_answer(spark, sheet_path(out_dir), SHEET_SCHEMA)
            .withColumnRenamed("Analysis No.", "analysis_no"))


def clean_crash_report(t: Tables) -> DataFrame:
    """Scalar analyses 1, 2, 4 and 9 after dropping exact repeated rows from every
    extract; rows that differ in any column (corrections) are kept."""
    deduped = from_frames({n: distinct_rows(t[n]) for n in ("units", "primary_person", "damages")})
    return scalar_answers(deduped, A.SCALAR_ANALYSES, with_description=False)


CLEAN_CRASH_REPORT_SQL = """
WITH pp AS (SELECT DISTINCT * FROM primary_person), u AS (SELECT DISTINCT * FROM units),
d AS (SELECT DISTINCT * FROM damages)
SELECT 1 AS analysis_no, (SELECT count(*) FROM (SELECT CRASH_ID FROM pp
  WHERE PRSN_GNDR_ID = 'MALE' AND PRSN_INJRY_SEV_ID = 'KILLED' GROUP BY 1 HAVING count(*) > 2))::BIGINT AS value
UNION ALL SELECT 2, (SELECT count(*) FROM u WHERE contains(VEH_BODY_STYL_ID, 'MOTORCYCLE'))::BIGINT
UNION ALL SELECT 4, (SELECT count(*) FROM (SELECT DISTINCT u.CRASH_ID, u.UNIT_NBR FROM u JOIN pp
  ON pp.CRASH_ID = u.CRASH_ID AND pp.UNIT_NBR = u.UNIT_NBR
  WHERE u.VEH_HNR_FL = 'Y' AND pp.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')))::BIGINT
UNION ALL SELECT 9, (SELECT count(*) FROM d JOIN u ON d.CRASH_ID = u.CRASH_ID
  WHERE d.DAMAGED_PROPERTY = 'NONE'
    AND (u.VEH_DMAG_SCL_1_ID IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST')
      OR u.VEH_DMAG_SCL_2_ID IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST'))
    AND u.FIN_RESP_TYPE_ID IN ('PROOF OF LIABILITY INSURANCE', 'LIABILITY INSURANCE POLICY',
                               'INSURANCE BINDER'))::BIGINT
"""

ANSWER_SCHEMAS: dict[int, T.StructType] = {
    3: T.StructType([T.StructField("VEH_MAKE_ID", T.StringType()), T.StructField("count", T.LongType())]),
    5: T.StructType([T.StructField("DRVR_LIC_STATE_ID", T.StringType()), T.StructField("count", T.LongType())]),
    6: T.StructType([T.StructField("VEH_MAKE_ID", T.StringType()),
                     T.StructField("TOTAL_INJRY_AND_DEATH_SUM", T.LongType())]),
    7: T.StructType([T.StructField("VEH_BODY_STYL_ID", T.StringType()),
                     T.StructField("PRSN_ETHNICITY_ID", T.StringType()), T.StructField("count", T.LongType())]),
    8: T.StructType([T.StructField("DRVR_ZIP", T.StringType()), T.StructField("count", T.LongType())]),
    10: T.StructType([T.StructField("VEH_MAKE_ID", T.StringType()), T.StructField("count", T.LongType())]),
}


def read_table_answer(spark: SparkSession, out_dir: str, number: int) -> DataFrame:
    """Reads back the CSV answer of a table analysis, typed by its column names."""
    return read_answer(spark, answer_path(out_dir, number), ANSWER_SCHEMAS[number])


def write_answer_csv(answer: DataFrame, path: str, schema: T.StructType) -> DataFrame:
    """Writes a table answer as a headered CSV folder (replacing only ``path``) and
    returns it as read back by header."""
    write_csv(answer, path, single_file=True)
    return read_answer(answer.sparkSession, path, schema)
