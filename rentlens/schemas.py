"""Fixed schemas of the data contract (French column names are part of it)."""

from __future__ import annotations

from pyspark.sql import types as T

LISTING_FIELDS = [
    "id", "timestamp", "batch_date", "code_insee", "ville",
    "surface", "nb_pieces", "price", "dpe", "description",
]

LISTING_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("batch_date", T.StringType()),
    T.StructField("code_insee", T.StringType()),
    T.StructField("ville", T.StringType()),
    T.StructField("surface", T.IntegerType()),
    T.StructField("nb_pieces", T.IntegerType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("dpe", T.StringType()),
    T.StructField("description", T.StringType()),
])

RISK_FIELDS = ["code_insee", "risque_inondation", "risque_industriel", "risque_sismique"]

RISK_SCHEMA = T.StructType([
    T.StructField("code_insee", T.StringType()),
    T.StructField("risque_inondation", T.BooleanType()),
    T.StructField("risque_industriel", T.BooleanType()),
    T.StructField("risque_sismique", T.IntegerType()),
])

RATE_FIELDS = ["date_valeur", "taux_euribor_3m", "taux_nominal_20ans", "taux_usure"]

RATE_SCHEMA = T.StructType([
    T.StructField("date_valeur", T.StringType()),
    T.StructField("taux_euribor_3m", T.DoubleType()),
    T.StructField("taux_nominal_20ans", T.DoubleType()),
    T.StructField("taux_usure", T.DoubleType()),
])

# Kafka's record layout, also used by the file-based message log.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

INDICATOR_FIELDS = ["mensualite", "loyer_estime", "cashflow", "rentabilite_brute", "score_investissement"]

FACT_FIELDS = [
    "listing_id", "code_insee", "property_id", "prix_acquisition", "loyer_estime",
    "rentabilite_brute", "cashflow", "score_investissement", "date_creation", "metadata",
]

FACT_SCHEMA = T.StructType([
    T.StructField("listing_id", T.StringType()),
    T.StructField("code_insee", T.StringType()),
    T.StructField("property_id", T.StringType()),
    T.StructField("prix_acquisition", T.DoubleType()),
    T.StructField("loyer_estime", T.DoubleType()),
    T.StructField("rentabilite_brute", T.DoubleType()),
    T.StructField("cashflow", T.DoubleType()),
    T.StructField("score_investissement", T.DoubleType()),
    T.StructField("date_creation", T.TimestampNTZType()),
    T.StructField("metadata", T.StringType()),
])

DIM_LOCATION_SCHEMA = T.StructType([
    T.StructField("code_insee", T.StringType()),
    T.StructField("ville", T.StringType()),
    T.StructField("code_postal", T.StringType()),
    T.StructField("departement", T.StringType()),
    T.StructField("zone_tendu", T.BooleanType()),
])

DIM_PROPERTIES_SCHEMA = T.StructType([
    T.StructField("property_id", T.StringType()),
    T.StructField("type_bien", T.StringType()),
    T.StructField("surface", T.DoubleType()),
    T.StructField("nb_pieces", T.IntegerType()),
    T.StructField("dpe_class", T.StringType()),
    T.StructField("annee_construction", T.IntegerType()),
])

MARKET_TRENDS_SCHEMA = T.StructType([
    T.StructField("ville", T.StringType()),
    T.StructField("date_jour", T.DateType()),
    T.StructField("prix_m2_moyen", T.DoubleType()),
    T.StructField("nb_annonces", T.IntegerType()),
])

REF_TAUX_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date_valeur", T.DateType()),
    T.StructField("taux_interet_moyen", T.DoubleType()),
    T.StructField("taux_usure", T.DoubleType()),
])

# The six star-schema tables and their keys.
WAREHOUSE_TABLES = {
    "fact_listings": (FACT_SCHEMA, ["listing_id"]),
    "dim_location": (DIM_LOCATION_SCHEMA, ["code_insee"]),
    "dim_properties": (DIM_PROPERTIES_SCHEMA, ["property_id"]),
    "agg_market_trends": (MARKET_TRENDS_SCHEMA, ["ville", "date_jour"]),
    "ref_georisques": (RISK_SCHEMA, ["code_insee"]),
    "ref_taux": (REF_TAUX_SCHEMA, ["id"]),
}
