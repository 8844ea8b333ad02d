"""Standardizing raw rows: one full establishment and the rule order."""

import datetime as dt

from snapforge.operators.standardize import name_columns, standardize
from snapforge.registry import ESTABLISHMENT_COLUMNS, ESTABLISHMENTS, MUNICIPALITIES

AT = dt.datetime(2025, 9, 5, 8, 0, tzinfo=dt.timezone.utc)

# A raw establishment line, invented for the test.
LINE = ['12.345.678', '0001', '95', '1', ' padaria são joão ', '02', '20200131', '00', None, None, '19990501',
        '4721102', '4712100,5611203', 'rua', 'das flores', '10', None, 'centro', '01001-000', 'sp', '7107',
        '11', '5555-0100', None, None, None, None, 'loja@example.com', None, None]


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ESTABLISHMENT_COLUMNS))


def test_full_establishment(spark):
    row = standardize(raw_frame(spark, [LINE]), ESTABLISHMENTS, AT).first()
    assert row["cnpj_basico"] == "12345678"
    assert row["identificador_matriz_filial"] == "SIM"
    assert row["nome_fantasia"] == "PADARIA SÃO JOÃO"
    assert row["situacao_cadastral"] == "ATIVA"
    assert row["data_situacao_cadastral"] == dt.date(2020, 1, 31)
    assert row["cep"] == "01001000"
    assert row["cnpj_completo"] == "12.345.678/0001-95"
    assert row["sys_datatualizacao"] is None
    assert row["sys_vlrhash"] == "662e9c2251256ba10ce2fa58a9eb378d8ad67415e4eba09583644c7768849c59"


def test_moving_a_phone_keeps_the_fingerprint(spark):
    moved = list(LINE)
    moved[21], moved[22], moved[23], moved[24] = None, None, "11", "5555-0100"
    rows = standardize(raw_frame(spark, [LINE, moved]), ESTABLISHMENTS, AT).collect()
    assert rows[0]["sys_vlrhash"] == rows[1]["sys_vlrhash"]


def test_silver_columns_and_types(spark):
    df = standardize(raw_frame(spark, [LINE]), ESTABLISHMENTS, AT)
    assert tuple(df.columns) == ESTABLISHMENTS.silver_columns
    types = dict(df.dtypes)
    assert types["data_inicio_atividade"] == "date" and types["idMunicipio"] == "string"
    assert types["sys_datimportacao"] == "timestamp"


def test_municipality_codes_become_integers(spark):
    raw = spark.createDataFrame([("0007", " sao paulo "), ("x", "SEM CODIGO")], "idMunicipio string, txtMunicipio string")
    rows = standardize(raw, MUNICIPALITIES, AT).collect()
    assert [(r[0], r[1]) for r in rows] == [(7, "SAO PAULO"), (None, "SEM CODIGO")]


def test_name_columns_checks_width(spark):
    df = spark.createDataFrame([("a", "b")], "x string, y string")
    assert name_columns(df, ["p", "q"]).columns == ["p", "q"]
    try:
        name_columns(df, ["p"])
    except ValueError:
        pass
    else:
        raise AssertionError("width mismatch accepted")
