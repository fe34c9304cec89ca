"""Queries over the extracted ledger: cleaning, consolidation, audits and profiling."""

from pyspark.sql import DataFrame, SparkSession

from trimestra.datasets import CONSOLIDATED
from trimestra.operators import ledger_audits, ledger_profile
from trimestra.operators.ledger import clean_lines, consolidate_lines
from trimestra.operators.names import find_name_conflicts, repair_names
from trimestra.sinks.text_files import write_csv
from trimestra.sources.tables import read_table
from trimestra.storage import resolve_output_folder


def _read_ledger_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ledger_lines")


def clean_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines with a positive balance, with clean ids, amounts, tax ids, names and periods.

    Unparseable ids and unparseable or negative balances become 0. Within a file, non-null names are
    replaced by the latest name for the tax id. Malformed declared periods are flagged, not dropped.
    """
    return clean_lines(_read_ledger_lines(spark, data_dir)).select(
        "line_id",
        "registro_ans",
        "cnpj",
        "cnpj_status",
        "razao_social",
        "trimestre",
        "ano",
        "vl_saldo_inicial",
        "valor_despesas",
    )


def consolidate_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate the full cleaned ledger into expenses per company and quarter, and publish them.

    The quarter comes from the archive name. Duplicate and late-arriving lines are included. The job
    overwrites the consolidated CSV.
    """
    output_path = (
        f"{resolve_output_folder(spark, out_dir, 'consolidate')}/{CONSOLIDATED}"
    )
    return write_csv(
        consolidate_lines(_read_ledger_lines(spark, data_dir)), output_path
    )


def name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tax ids that appear under multiple legal names within a single CSV file."""
    return find_name_conflicts(
        _read_ledger_lines(spark, data_dir), ["archive_url", "member_name"]
    )


def repair_names_across_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set each line's name to the latest name for its tax id across the whole ledger.

    ``clean_ledger`` does this per file, so a renamed company keeps its old name in older files.
    """
    repaired = repair_names(_read_ledger_lines(spark, data_dir))
    return repaired.select("line_id", "cnpj", "razao_social", "was_changed")


def check_declared_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per CSV file whose declared period is malformed or differs from the archive's."""
    return ledger_audits.count_declared_period_errors(
        _read_ledger_lines(spark, data_dir)
    )


def amount_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closing balances that parse differently when dots are treated as thousands separators.

    Cleaning parses ``1.234,56`` as 0, so these lines quantify the amount lost to that rule.
    """
    return ledger_audits.find_ambiguous_amounts(_read_ledger_lines(spark, data_dir))


def ledger_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines per archive that the cleaning rules set to zero, merge or drop."""
    return ledger_audits.build_archive_quality_report(
        _read_ledger_lines(spark, data_dir)
    )


def balance_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find company-quarters whose opening balance differs from the prior quarter's closing balance.

    A mismatch suggests a restatement or missing lines. Company 0 and unknown periods are excluded.
    """
    return ledger_audits.find_balance_discontinuities(
        _read_ledger_lines(spark, data_dir)
    )


def recover_ids_by_tax_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match lines with an invalid or unknown company id to a company by tax id.

    ``registro_ans`` is set only if exactly one company has that tax id.
    """
    companies = read_table(spark, data_dir, "entities")
    return ledger_audits.recover_company_ids(
        _read_ledger_lines(spark, data_dir), companies
    )


def approx_distinct_filers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct companies and accounts per quarter and overall."""
    return ledger_profile.estimate_distinct_filers(_read_ledger_lines(spark, data_dir))


def approx_expense_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of each quarter's ledger expenses."""
    return ledger_profile.estimate_expense_quantiles(
        _read_ledger_lines(spark, data_dir)
    )


def approx_heavy_filers(
    spark: SparkSession, data_dir: str, one_in: int = 500
) -> DataFrame:
    """Find the heavy-hitter company ids by line count, including the sentinel 0 for invalid ids."""
    return ledger_profile.find_heavy_hitters(
        _read_ledger_lines(spark, data_dir), one_in
    )
