"""Serving-layer queries backed by exported CSV files instead of the warehouse.

Each query reads the exports in a data folder or under ``files_dir``, such as the export written by
``build_mart``. Rows keep their exported names, states and statistics.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trimestra.datasets import MART
from trimestra.operators.dashboard import build_export_panels
from trimestra.operators.exported import rank_export_high_spenders, build_export_lookups
from trimestra.operators.saved_searches import run_export_searches
from trimestra.plans.ingestion import load_mart_export
from trimestra.plans.warehouse import build_mart
from trimestra.schemas import MART_HEADERS
from trimestra.sources.exports import load_exports
from trimestra.sources.tables import read_files, read_table
from trimestra.storage import materialize, resolve_output_folder


def _load_export_rows(
    spark: SparkSession, data_dir: str, files_dir: str | None
) -> DataFrame:
    return load_exports(read_files(spark, data_dir, "export_files", files_dir))


def mart_export_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild and export the mart, then read it back with the serving layer's loader.

    Every row with a company name is preserved, with amounts exact to the cent. Empty strings become
    null and missing amounts become 0.
    """
    out_dir = resolve_output_folder(spark, out_dir, "mart")
    build_mart(spark, data_dir, out_dir)
    return load_mart_export(spark, data_dir, files_dir=f"{out_dir}/{MART}").select(
        *MART_HEADERS
    )


def listing_from_exports(
    spark: SparkSession, data_dir: str, files_dir: str | None = None
) -> DataFrame:
    """Return the result page, total and page count for each saved search, in export order.

    Search terms are matched literally, not as regular expressions. A page number or page size below
    1 yields a null result.
    """
    exports = materialize(_load_export_rows(spark, data_dir, files_dir))
    return run_export_searches(read_table(spark, data_dir, "saved_searches"), exports)


def lookups_from_exports(
    spark: SparkSession,
    data_dir: str,
    files_dir: str | None = None,
    company: int | None = None,
) -> DataFrame:
    """Return the details and exported history of every company id, or only of ``company``.

    Name and state come from the id's first row, and the total is the sum of all its rows. An
    unknown id returns no rows.
    """
    exports = _load_export_rows(spark, data_dir, files_dir)
    if company is not None:
        exports = exports.filter(col("registro_ans") == company)
    return build_export_lookups(materialize(exports))


def above_mean_from_exports(
    spark: SparkSession,
    data_dir: str,
    files_dir: str | None = None,
    min_quarters: int = 2,
) -> DataFrame:
    """Rank companies, keyed by id and name, that repeatedly exceed the mean exported amount."""
    exports = _load_export_rows(spark, data_dir, files_dir)
    amounts = materialize(
        exports.select("registro_ans", "razao_social", "valor_despesas")
    )
    return rank_export_high_spenders(amounts, min_quarters)


def dashboard_from_exports(
    spark: SparkSession,
    data_dir: str,
    files_dir: str | None = None,
    q: str = "",
    page: int = 1,
) -> DataFrame:
    """Build the three dashboard panels using each row's exported name, state and total.

    The pie chart and the state bar chart include duplicate rows. Growth is computed per id and
    name; if a company has duplicate rows for a quarter, the first exported row is used.
    """
    return build_export_panels(
        materialize(_load_export_rows(spark, data_dir, files_dir)), q, page
    )
