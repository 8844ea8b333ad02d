"""Preset specs for the public company registry's monthly snapshots.

Two tables are configured: municipalities (the dimension) and establishments
(the large fact table). Archive prefixes, column layouts, keys and code labels
below must match the published file layout exactly.
"""

from __future__ import annotations

from snapforge.functions import decode_labels, digits_only, flag, format_cnpj, to_long
from snapforge.spec import TableSpec

# Registration status codes and their labels, as published with the registry.
STATUS_LABELS = {
    "01": "NULA",
    "02": "ATIVA",
    "03": "SUSPENSA",
    "04": "INAPTA",
    "05": "ATIVA NAO REGULAR",
    "08": "BAIXADA",
}
STATUS_UNKNOWN = "DESCONHECIDO"
STATUS_ACTIVE = "ATIVA"
STATUS_CLOSED = "BAIXADA"

# Head-office flag: raw "1" is a head office ("SIM"), anything else a branch ("NAO").
HEAD_OFFICE_CODE = "1"
HEAD_OFFICE = "SIM"
BRANCH = "NAO"

# Positional layout of a municipality line.
MUNICIPALITY_COLUMNS = ("idMunicipio", "txtMunicipio")

# Positional layout of an establishment line, in file order.
ESTABLISHMENT_COLUMNS = (
    "cnpj_basico", "cnpj_ordem", "cnpj_dv", "identificador_matriz_filial",
    "nome_fantasia", "situacao_cadastral", "data_situacao_cadastral",
    "motivo_situacao_cadastral", "nome_cidade_exterior", "codigo_pais",
    "data_inicio_atividade", "cnae_fiscal_principal", "cnae_fiscal_secundaria",
    "tipo_logradouro", "logradouro", "numero", "complemento", "bairro",
    "cep", "uf", "idMunicipio", "ddd_1", "telefone_1", "ddd_2",
    "telefone_2", "ddd_fax", "fax", "email", "situacao_especial",
    "data_situacao_especial",
)

ESTABLISHMENT_KEYS = ("cnpj_basico", "cnpj_ordem", "cnpj_dv", "identificador_matriz_filial")
MUNICIPALITY_KEYS = ("idMunicipio",)

# Columns reduced to their digits: the three number parts, postal code and phones.
DIGIT_COLUMNS = ("cnpj_basico", "cnpj_ordem", "cnpj_dv", "cep", "telefone_1", "telefone_2", "fax")

MUNICIPALITIES = TableSpec(
    name="tb_municipios",
    prefix="Municipios",
    columns=MUNICIPALITY_COLUMNS,
    keys=MUNICIPALITY_KEYS,
    rules={"idMunicipio": to_long},
)

ESTABLISHMENTS = TableSpec(
    name="tb_estabelecimentos",
    prefix="Estabelecimentos",
    columns=ESTABLISHMENT_COLUMNS,
    keys=ESTABLISHMENT_KEYS,
    rules={
        **{c: digits_only for c in DIGIT_COLUMNS},
        "situacao_cadastral": lambda c: decode_labels(c, STATUS_LABELS, STATUS_UNKNOWN),
        "identificador_matriz_filial": lambda c: flag(c, HEAD_OFFICE_CODE, HEAD_OFFICE, BRANCH),
    },
    derived=(
        ("cnpj_completo",
         lambda cleaned: format_cnpj(cleaned["cnpj_basico"], cleaned["cnpj_ordem"], cleaned["cnpj_dv"])),
    ),
)

# Routing order matters: the first spec whose prefix starts a file name wins.
REGISTRY_SPECS = (MUNICIPALITIES, ESTABLISHMENTS)
