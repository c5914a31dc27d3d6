"""Declared schemas of the source tables and of the views built from them.

Column names and category values are Portuguese because they are the data
contract of the sampling database.
"""

from __future__ import annotations

from pyspark.sql import types as T

COLETAS = T.StructType([
    T.StructField("coleta_id", T.LongType()),
    T.StructField("local_id", T.LongType()),
    T.StructField("data_hora", T.TimestampNTZType()),
    T.StructField("descricao_amostra", T.StringType()),
    T.StructField("ph", T.DoubleType()),
    T.StructField("carac_ph", T.StringType()),
    T.StructField("turbidez_ntu", T.DoubleType()),
    T.StructField("temp_agua_c", T.DoubleType()),
    T.StructField("temp_ar_c", T.DoubleType()),
    T.StructField("umidade_ar_perc", T.DoubleType()),
    T.StructField("h_ion_conc", T.DoubleType()),
    T.StructField("oh_ion_conc", T.DoubleType()),
    T.StructField("ponto_orvalho_c", T.DoubleType()),
])

LOCAIS = T.StructType([
    T.StructField("local_id", T.LongType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("descricao_local", T.StringType()),
])

FOTOS = T.StructType([
    T.StructField("coleta_id", T.LongType()),
    T.StructField("url_foto", T.StringType()),
])

SOURCE_SCHEMAS = {"coletas": COLETAS, "locais": LOCAIS, "fotos": FOTOS}

#: Readings carried by every sample (all columns but the id and the site).
SAMPLE_FIELDS = [f.name for f in COLETAS.fields if f.name not in ("coleta_id", "local_id")]

#: The sample view: one row per (sample, photo link), in the select order of
#: the dashboard's query.
VIEW_COLUMNS = ["coleta_id", *SAMPLE_FIELDS, "latitude", "longitude",
                "descricao_local", "url_foto"]

#: The enriched view adds the site category and the direct-view photo link.
ENRICHED_COLUMNS = [*VIEW_COLUMNS, "local_categoria", "url_foto_view"]

_FIELDS = {f.name: f for table in (COLETAS, LOCAIS, FOTOS) for f in table.fields}
VIEW = T.StructType([_FIELDS[name] for name in VIEW_COLUMNS])

#: The change log of the source database: what happened to a row of which table, and its new values.
ALTERACOES = T.StructType([
    T.StructField("alteracao_id", T.LongType()),
    T.StructField("instante", T.TimestampNTZType()),
    T.StructField("tabela", T.StringType()),
    T.StructField("operacao", T.StringType()),
    *_FIELDS.values(),
])

#: Readings of temperature loggers that are fitted at some sites.
LEITURAS = T.StructType([
    T.StructField("leitura_id", T.LongType()),
    T.StructField("local_id", T.LongType()),
    T.StructField("data_hora", T.TimestampNTZType()),
    T.StructField("temp_agua_c", T.DoubleType()),
])

#: Numeric readings summarised per site category.
MEASURES = ["ph", "turbidez_ntu", "temp_agua_c", "temp_ar_c", "umidade_ar_perc"]
