"""Aggregate wildlife survey counts and join them to the species reference table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not, expr, lit, nullif, year

from layerlake.functions.text import folded
from layerlake.operators.snapshot import greatest_per_key


def compute_species_totals(counts: DataFrame, taxa: DataFrame) -> DataFrame:
    """Total the records and individuals per species and year, and add each species' taxon.

    ``counts`` is the typed current snapshot. Species names are trimmed and lowercased for matching.
    Duplicates in ``taxa`` resolve to the smallest id, and unmatched species get a null taxon.
    Counts are aggregated before the join, so a frequent species causes no skew.
    """
    species = nullif(folded("SPECIES"), lit("")).alias("species")
    totals = counts.groupBy(species, year("CREATED_DATE").alias("survey_year")).agg(
        expr("count(*) AS records"),
        expr("count_if(TALLY IS NULL) AS untallied"),
        expr("sum(TALLY) AS individuals"),
    )
    taxa_lookup = taxa.select(species, "OBJECTID", "GROUP", bitwise_not("OBJECTID"))
    taxa_lookup = taxa_lookup.toDF("species", "taxon_id", "taxon_group", "seniority")
    joined = totals.join(
        greatest_per_key(taxa_lookup, ["species"], ["seniority"]), "species", "left"
    )
    return joined.select(
        *totals.columns[:2], "taxon_id", "taxon_group", *totals.columns[2:]
    )
