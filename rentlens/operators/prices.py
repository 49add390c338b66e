"""A model of asking prices, learnt from past listings, that estimates what a listing would usually ask.

The price per square metre of a listing is that of its commune, times a factor
for each of its traits. Both are medians of logarithms, so single odd prices
don't move them. Communes with few listings lean on their department, and that
on the whole country; the same holds for traits, which lean on no effect.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators.scalars import with_scalar_row
from rentlens.session import materialize

#: Listings of its own that a place, or a trait, needs to count as much as what it leans on. Prices differ far more
#: between communes than within one, so a single listing already tells much about its commune; traits matter little.
PLACE_LEAN, TRAIT_LEAN = 0.3, 50
ACCURACY = 10_000


@dataclass(frozen=True)
class PriceModel:
    """``places``: log price per m² by department and commune (both null: everywhere). ``traits``: log factor by trait and level."""

    places: DataFrame
    traits: DataFrame

    def save(self, folder: str) -> None:
        self.places.write.parquet(f"{folder}/places")
        self.traits.write.parquet(f"{folder}/traits")

    @staticmethod
    def load(spark: SparkSession, folder: str) -> PriceModel:
        return PriceModel(spark.read.parquet(f"{folder}/places"), spark.read.parquet(f"{folder}/traits"))


def _commune() -> Column:
    """The commune code in its usual form: five places, with the leading zero that some sources lose."""
    code = F.trim("code_insee")
    return F.when(code.rlike("^[0-9]{4}$"), F.concat(F.lit("0"), code)).when(F.length(code) > 0, code)


def _department() -> Column:
    code = _commune()
    return F.when(code.startswith("97"), F.substring(code, 1, 3)).otherwise(F.substring(code, 1, 2))


def _traits() -> Column:
    """(trait, level) pairs of a listing: energy class, size band, and rooms against what its size suggests."""
    energy = F.upper(F.trim("dpe"))
    size = F.floor(2 * F.log2(F.greatest(F.col("surface").cast("double"), F.lit(1.0)))).cast("string")
    rooms = (F.col("nb_pieces") - F.greatest(F.lit(1), F.floor(F.col("surface") / 25))).cast("string")
    pair = lambda name, level: F.struct(F.lit(name).alias("trait"), F.coalesce(level, F.lit("unknown")).alias("level"))
    return F.array(pair("energy", F.when(energy.rlike("^[A-G]$"), energy)), pair("size", size), pair("rooms", rooms))


def _median(value: Column) -> Column:
    return F.percentile_approx(value, 0.5, ACCURACY)


def learn_prices(listings: DataFrame) -> PriceModel:
    """Learn from listings with a positive price and surface; each row counts, repeated ones too.

    Medians are approximate aggregates with partial sums, so a commune with a
    large share of all listings costs no task much.
    """
    rows = listings.select(F.log(F.col("price") / F.col("surface")).alias("seen"), "code_insee", "surface", "nb_pieces", "dpe",
                           _department().alias("department"), _commune().alias("commune"))
    groups = rows.rollup("department", "commune").agg(_median(F.col("seen")).alias("median"), F.count(F.lit(1)).alias("n"), F.grouping_id().alias("coarse"))
    groups = materialize(groups.filter("coarse = 3 OR coarse = 1 AND department IS NOT NULL OR coarse = 0 AND commune IS NOT NULL"))
    leaning = lambda own, other: (F.col("n") * F.col(own) + PLACE_LEAN * F.col(other)) / (F.col("n") + PLACE_LEAN)
    everywhere = groups.filter("coarse = 3").select(F.col("median").alias("overall"))
    departments = with_scalar_row(groups.filter("coarse = 1"), everywhere).select("department", leaning("median", "overall").alias("of_department"))
    communes = groups.filter("coarse = 0").join(departments, "department").select("department", "commune", leaning("median", "of_department").alias("log_price_m2"))
    places = materialize(communes.unionByName(departments.select("department", F.lit(None).cast("string").alias("commune"), F.col("of_department").alias("log_price_m2")))
                         .unionByName(everywhere.select(F.lit(None).cast("string").alias("department"), F.lit(None).cast("string").alias("commune"),
                                                        F.col("overall").alias("log_price_m2"))))
    left = _placed(rows, places).select((F.col("seen") - F.col("expected")).alias("left"), F.explode(_traits()).alias("of"))
    traits = left.groupBy("of.trait", "of.level").agg(_median(F.col("left")).alias("median"), F.count(F.lit(1)).alias("n"))
    return PriceModel(places, materialize(traits.select("trait", "level", (F.col("n") * F.col("median") / (F.col("n") + TRAIT_LEAN)).alias("log_factor"))))


def _placed(listings: DataFrame, places: DataFrame) -> DataFrame:
    """Adds ``expected``: the log price per m² of the commune, else of the department, else of everywhere."""
    communes = places.filter("commune IS NOT NULL").select(F.col("commune").alias("_commune"), F.col("log_price_m2").alias("_here"))
    departments = places.filter("commune IS NULL AND department IS NOT NULL").select(F.col("department").alias("_department"), F.col("log_price_m2").alias("_near"))
    everywhere = places.filter("department IS NULL AND commune IS NULL").select(F.col("log_price_m2").alias("_overall"))
    joined = (listings.withColumns({"_commune": _commune(), "_department": _department()})
              .join(communes, "_commune", "left").join(departments, "_department", "left"))
    return with_scalar_row(joined, everywhere).withColumn("expected", F.coalesce("_here", "_near", "_overall")).drop(
        "_commune", "_department", "_here", "_near", "_overall")


def estimate_prices(listings: DataFrame, model: PriceModel) -> DataFrame:
    """Adds ``prix_estime``, from code_insee, surface, nb_pieces and dpe alone.

    Unknown communes and levels get the estimate of what they lean on. Without
    a surface there is no estimate, nor from a model that has seen no listing.
    """
    factors = model.traits.agg(F.map_from_entries(F.collect_list(F.struct(F.concat_ws(":", "trait", "level"), "log_factor"))).alias("_factors"))
    placed = with_scalar_row(_placed(listings, model.places), factors)
    factor = F.aggregate(_traits(), F.lit(0.0), lambda total, t: total + F.coalesce(
        F.try_element_at(F.col("_factors"), F.concat_ws(":", t["trait"], t["level"])), F.lit(0.0)))
    return placed.withColumn("prix_estime", F.col("surface") * F.exp(F.col("expected") + factor)).drop("expected", "_factors")


def price_errors(estimated: DataFrame) -> DataFrame:
    """One row: the number of listings and the median of their relative errors."""
    error = F.abs(F.col("prix_estime") - F.col("price")) / F.col("price")
    return estimated.agg(F.count(F.lit(1)).alias("n_listings"), _median(error).alias("median_error"))
