"""Source tables that come with other column types, and ranges for a partitioned read."""

from __future__ import annotations

import datetime as dt

import pytest

from hydrolens import schemas
from hydrolens.session import shared_dir
from hydrolens.sources import tables


def test_database_types_become_the_declared_ones(spark):
    """Decimals, narrow integers and texts, as a database driver may return them; values made up for the test."""
    typed = spark.sql("""SELECT CAST(1 AS INT) AS coleta_id, CAST(2 AS SMALLINT) AS local_id,
        TIMESTAMP_NTZ '2024-01-01 08:00:00' AS data_hora, '' AS descricao_amostra, CAST(7.25 AS DECIMAL(4,2)) AS ph,
        'Neutro' AS carac_ph, 12 AS turbidez_ntu, CAST(NULL AS DOUBLE) AS temp_agua_c, CAST(NULL AS DOUBLE) AS temp_ar_c,
        50.5D AS umidade_ar_perc, 1e-7D AS h_ion_conc, 1e-7D AS oh_ion_conc, 10.0D AS ponto_orvalho_c""")
    found = tables.conform(typed, schemas.COLETAS, "coletas")
    assert [(f.name, f.dataType) for f in found.schema] == [(f.name, f.dataType) for f in schemas.COLETAS]
    assert tuple(found.first()) == (1, 2, dt.datetime(2024, 1, 1, 8), "", 7.25, "Neutro", 12.0, None, None, 50.5, 1e-7, 1e-7, 10.0)


def test_a_partitioned_read_needs_its_bounds(spark):
    with pytest.raises(tables.SourceError):
        tables.read_jdbc_table(spark, "jdbc:none", "coletas", partition_column="COLETA_ID")


def test_written_tables_go_to_the_shared_folder(spark):
    assert shared_dir(spark, "a", "b").endswith("/hydrolens/a/b")
