"""Queries over the raw company registry."""

from pyspark.sql import DataFrame, SparkSession

from trimestra.operators.lineage import build_lineage_groups
from trimestra.operators.registry import (
    get_current_companies,
    find_superseded_ids,
    with_tax_id_status,
)
from trimestra.sources.tables import read_expenses, read_registrations


def clean_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the registry, keeping the latest registration for each tax id.

    Registrations without a date rank last. All values come unmodified from the selected row.
    """
    return get_current_companies(read_registrations(spark, data_dir))


def validate_tax_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize every registered tax id and validate its length and check digits."""
    validated = with_tax_id_status(read_registrations(spark, data_dir))
    return validated.select("registro_ans", "cnpj_raw", "cnpj", "cnpj_status")


def superseded_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each registration dropped by deduplication to the one that supersedes it.

    Expenses filed under an old id are excluded from the statistics unless ``still_listed`` is true.
    """
    return find_superseded_ids(read_registrations(spark, data_dir))


def entity_lineage_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of ids linked by shared tax ids, with total expenses."""
    return build_lineage_groups(
        read_registrations(spark, data_dir), read_expenses(spark, data_dir)
    )
