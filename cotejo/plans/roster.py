"""Read the member roster, which senders upload to the same staging table as their adjustments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from cotejo import settings
from cotejo.functions.cells import clean
from cotejo.functions.payloads import may_have_key
from cotejo.operators.extract import with_cells
from cotejo.operators.groups import greatest_per_key
from cotejo.plans.layout import LINE_ID, ROSTER_FIELDS, USER
from cotejo.plans.loads import read_loads, roster_loads
from cotejo.sources.tables import read_location, scan_load_catalog, scan_staged_lines

ROSTER_DOCUMENT = ("ben_tipo_id_base", "ben_id_base")
ROSTER_COLUMNS = (USER, *ROSTER_DOCUMENT, *LINE_ID)


def roster_entries(staged: DataFrame) -> DataFrame:
    """Extract cleaned roster fields from all staged rows with a user code, regardless of load or status."""
    prefiltered = staged.filter(may_have_key(col("valor"), ROSTER_FIELDS[0].key))
    cells = with_cells(prefiltered, "valor", ROSTER_FIELDS)
    entries = cells.withColumns(
        {field.column: clean(field.column) for field in ROSTER_FIELDS}
    )
    return entries.filter(isnotnull(USER)).select(*ROSTER_COLUMNS)


def roster_lines(staged: DataFrame, loads: DataFrame) -> DataFrame:
    """Return the entries of active roster loads."""
    return read_loads(staged, roster_loads(loads), roster_entries)


def newest_per_user(entries: DataFrame) -> DataFrame:
    """Return each user's latest entry by load ID, then line number, even if its document is blank."""
    return greatest_per_key(entries, [USER], [*LINE_ID, *ROSTER_DOCUMENT])


def scan_roster_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    if location := settings.table_location(spark, "roster"):
        return read_location(spark, location).select(*ROSTER_COLUMNS)
    return roster_lines(
        scan_staged_lines(spark, data_dir), scan_load_catalog(spark, data_dir)
    )


def baseline_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest beneficiary document for each user in the active roster loads."""
    return newest_per_user(scan_roster_lines(spark, data_dir))
