"""Parse weather sensor API responses, which list variables and their readings."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, inline, lit, when
from pyspark.sql.types import ArrayType, StringType

from dockhour.functions.parsing import (
    finite_number,
    iso_minute,
    evaluate_once,
    whole_number,
    with_json_document,
)
from dockhour.operators.catalogue import filter_codes
from dockhour.operators.cleaning import drop_null_rows
from dockhour.schemas import struct, text_struct

# The sensor network's codes and display names for the variables of interest.
VARIABLE_NAMES = {
    30: "Vel. viento",
    32: "Temperatura",
    33: "Humedad relativa",
    34: "Precipitación",
    35: "Presión",
}
VALIDATED_STATUS = "V"

RESPONSE_SCHEMA = ArrayType(
    struct(
        codi=StringType(),
        lectures=ArrayType(text_struct("data", "valor", "estat", "baseHoraria")),
    )
)


def flatten_sensor_responses(responses: DataFrame) -> DataFrame:
    """Return one row per reading, with time and value as strings. Skip malformed responses."""
    parsed = with_json_document(responses, RESPONSE_SCHEMA)
    variables = parsed.select("response_id", "codi_estacio", inline("document"))
    with_codes = variables.withColumn("codi_variable", whole_number(col("codi")))
    return with_codes.select(
        "response_id", "codi_estacio", "codi_variable", inline("lectures")
    )


def clean_sensor_readings(
    raw_df: DataFrame, variable_names: Mapping[int, str] = VARIABLE_NAMES
) -> DataFrame:
    """Cast and label validated readings, keeping those with a valid UTC time and finite value."""
    name_exprs = [
        when(col("codi_variable") == code, name)
        for code, name in variable_names.items()
    ]
    typed_df = raw_df.filter(col("estat") == VALIDATED_STATUS).select(
        "response_id",
        "codi_estacio",
        "codi_variable",
        evaluate_once(
            data=iso_minute(col("data"), "Z"), valor=finite_number(col("valor"))
        ),
        col("estat").alias("codi_estat"),
        col("baseHoraria").alias("codi_base"),
        coalesce(*name_exprs, lit("UNKNOWN")).alias("nom_variable"),
    )
    return drop_null_rows(typed_df, ["data", "valor"])


def sensor_readings(
    responses: DataFrame, variable_names: Mapping[int, str] = VARIABLE_NAMES
) -> DataFrame:
    """Return validated readings for the codes in ``variable_names``, without deduplicating."""
    filtered = filter_codes(
        flatten_sensor_responses(responses), "codi_variable", variable_names
    )
    return clean_sensor_readings(filtered, variable_names)
