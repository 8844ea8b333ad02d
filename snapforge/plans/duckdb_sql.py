"""The registry jobs restated as DuckDB SQL over the landed tables.

These statements are an independent formulation of what the Spark jobs
compute, used by the tests to check them row for row: the tables are
registered as views under their own names (``establishment_raw``,
``municipality_raw``, ``landing_listing``, ``refresh_requests``). The Gold
history in particular is stated here in one pass with window functions
(the stored fingerprint is always the one of a key's latest appearance;
a column keeps the last non-NULL value among the rows that were inserted
or changed), while the Spark job applies month after month.

DuckDB differences handled here: ``upper('ß')`` gives 'ẞ' where Spark gives
'SS'; ``regexp_replace`` needs the 'g' flag; ``||`` propagates NULL like
Spark's ``concat``; ``concat_ws`` skips NULLs in both engines.
"""

from __future__ import annotations

from snapforge.registry import ESTABLISHMENT_COLUMNS, ESTABLISHMENT_KEYS, STATUS_LABELS


def _digits(c: str) -> str:
    return f"regexp_replace({c}, '[^0-9]', '', 'g')"


def _norm(c: str) -> str:
    return f"trim(upper(replace({c}, 'ß', 'SS')), ' ')"


def _date(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[0-9]{{8}}') THEN try_strptime({c}, '%Y%m%d')::DATE END"


def _status(c: str) -> str:
    whens = " ".join(f"WHEN {c} = '{k}' THEN '{v}'" for k, v in STATUS_LABELS.items())
    return f"CASE {whens} ELSE 'DESCONHECIDO' END"


def _establishment_expr(c: str) -> str:
    if c.startswith("data"):
        return _date(c)
    if c in ("cnpj_basico", "cnpj_ordem", "cnpj_dv", "cep", "telefone_1", "telefone_2", "fax"):
        return _digits(c)
    if c == "situacao_cadastral":
        return _status(c)
    if c == "identificador_matriz_filial":
        return f"CASE WHEN {c} = '1' THEN 'SIM' ELSE 'NAO' END"
    return _norm(c)


_EST_SILVER = list(ESTABLISHMENT_COLUMNS) + ["cnpj_completo"]
_EST_ALL = _EST_SILVER + ["sys_datimportacao", "sys_datatualizacao", "sys_vlrhash"]
_EST_NONKEY = [c for c in _EST_ALL if c not in ESTABLISHMENT_KEYS]
_KEYS = ", ".join(ESTABLISHMENT_KEYS)
_KEYS_PRESENT = " AND ".join(f"{k} IS NOT NULL" for k in ESTABLISHMENT_KEYS)


def _null_mask(columns: list[str]) -> str:
    return " + ".join(f"(CASE WHEN {c} IS NULL THEN {1 << i} ELSE 0 END)" for i, c in enumerate(columns))


# Standardized establishment rows of every month, with the month's load time.
STANDARDIZED_ESTABLISHMENTS = (
    "SELECT " + ", ".join(f"{_establishment_expr(c)} AS {c}" for c in ESTABLISHMENT_COLUMNS)
    + ", ref_month, strptime(ref_month || '-05 08:00:00', '%Y-%m-%d %H:%M:%S') AS __at"
    + " FROM establishment_raw"
)

# The same rows with the display mask, audit columns and fingerprint.
SILVER_ESTABLISHMENTS = (
    "SELECT " + ", ".join(ESTABLISHMENT_COLUMNS)
    + ", substr(cnpj_basico, 1, 2) || '.' || substr(cnpj_basico, 3, 3) || '.' || substr(cnpj_basico, 6, 3)"
      " || '/' || cnpj_ordem || '-' || cnpj_dv AS cnpj_completo"
    + ", __at AS sys_datimportacao, NULL::TIMESTAMP AS sys_datatualizacao, ref_month"
    + f" FROM ({STANDARDIZED_ESTABLISHMENTS})"
)

SILVER_ESTABLISHMENTS_HASHED = (
    "SELECT * EXCLUDE (ref_month), sha256(concat_ws('||', "
    + ", ".join(f"{c}::VARCHAR" for c in _EST_SILVER)
    + ")) AS sys_vlrhash, ref_month"
    + f" FROM ({SILVER_ESTABLISHMENTS})"
)

# One row per (month, key group), the greatest fingerprint; ties broken on
# the positions of NULL columns, as the Spark job does.
KEPT_ESTABLISHMENTS = (
    f"SELECT * FROM ({SILVER_ESTABLISHMENTS_HASHED}) QUALIFY row_number() OVER ("
    f"PARTITION BY ref_month, {_KEYS} ORDER BY sys_vlrhash DESC, {_null_mask(_EST_NONKEY)}) = 1"
)

_EST_COLUMNS = ", ".join(_EST_ALL)

def replayed_establishments(last: str | None = None) -> str:
    """Gold after applying every month (up to ``last``) in order, in one pass."""
    where = f"WHERE ref_month <= '{last}'" if last else ""
    return f"""
WITH kept AS (SELECT * FROM ({KEPT_ESTABLISHMENTS}) {where}),
seq AS (
    SELECT *, lag(sys_vlrhash) OVER (PARTITION BY {_KEYS} ORDER BY ref_month) AS __prev
    FROM kept WHERE {_KEYS_PRESENT}
),
applied AS (
    SELECT *, __prev IS NULL AS __is_new FROM seq WHERE __prev IS NULL OR __prev <> sys_vlrhash
),
merged AS (
    SELECT {_KEYS},
        {", ".join(f"arg_max({c}, ref_month) FILTER (WHERE {c} IS NOT NULL) AS {c}"
                   for c in _EST_SILVER if c not in ESTABLISHMENT_KEYS)},
        max(sys_datimportacao) AS sys_datimportacao,
        max(sys_datimportacao) FILTER (WHERE NOT __is_new) AS sys_datatualizacao,
        arg_max(sys_vlrhash, ref_month) AS sys_vlrhash
    FROM applied GROUP BY {_KEYS}
)
SELECT {_EST_COLUMNS} FROM merged
UNION ALL
SELECT {_EST_COLUMNS} FROM kept WHERE NOT ({_KEYS_PRESENT})
"""


REPLAYED_ESTABLISHMENT_GOLD = replayed_establishments()

MUNICIPALITY_SILVER = """
SELECT CASE WHEN regexp_full_match(idMunicipio, '\\s*[+-]?[0-9]+\\s*')
            THEN TRY_CAST(trim(idMunicipio, ' \t\n\r') AS BIGINT) END AS idMunicipio,
       trim(upper(replace(txtMunicipio, 'ß', 'SS')), ' ') AS txtMunicipio,
       strptime(ref_month || '-05 08:00:00', '%Y-%m-%d %H:%M:%S') AS sys_datimportacao,
       NULL::TIMESTAMP AS sys_datatualizacao,
       ref_month
FROM municipality_raw
"""

KEPT_MUNICIPALITIES = f"""
SELECT idMunicipio, txtMunicipio, sys_datimportacao, sys_datatualizacao,
       sha256(concat_ws('||', idMunicipio::VARCHAR, txtMunicipio)) AS sys_vlrhash, ref_month
FROM ({MUNICIPALITY_SILVER})
QUALIFY row_number() OVER (PARTITION BY ref_month, idMunicipio
    ORDER BY sys_vlrhash DESC, (CASE WHEN txtMunicipio IS NULL THEN 1 ELSE 0 END)) = 1
"""

def replayed_municipalities(last: str | None = None) -> str:
    """Municipality Gold after every month (up to ``last``), in one pass."""
    where = f"WHERE ref_month <= '{last}'" if last else ""
    return f"""
WITH kept AS (SELECT * FROM ({KEPT_MUNICIPALITIES}) {where}),
seq AS (
    SELECT *, lag(sys_vlrhash) OVER (PARTITION BY idMunicipio ORDER BY ref_month) AS __prev
    FROM kept WHERE idMunicipio IS NOT NULL
),
applied AS (
    SELECT *, __prev IS NULL AS __is_new FROM seq WHERE __prev IS NULL OR __prev <> sys_vlrhash
)
SELECT idMunicipio,
       arg_max(txtMunicipio, ref_month) FILTER (WHERE txtMunicipio IS NOT NULL) AS txtMunicipio,
       max(sys_datimportacao) AS sys_datimportacao,
       max(sys_datimportacao) FILTER (WHERE NOT __is_new) AS sys_datatualizacao,
       arg_max(sys_vlrhash, ref_month) AS sys_vlrhash
FROM applied GROUP BY idMunicipio
UNION ALL
SELECT idMunicipio, txtMunicipio, sys_datimportacao, sys_datatualizacao, sys_vlrhash
FROM kept WHERE idMunicipio IS NULL
"""


REPLAYED_MUNICIPALITY_GOLD = replayed_municipalities()


def _month(sql: str, month: str, columns: str = "* EXCLUDE (ref_month)") -> str:
    return f"SELECT {columns} FROM ({sql}) WHERE ref_month = '{month}'"


STANDARDIZE_ESTABLISHMENTS = _month(SILVER_ESTABLISHMENTS_HASHED, "2025-09")
STANDARDIZE_MUNICIPALITIES = f"""
SELECT idMunicipio, txtMunicipio, sys_datimportacao, sys_datatualizacao,
       sha256(concat_ws('||', idMunicipio::VARCHAR, txtMunicipio)) AS sys_vlrhash
FROM ({MUNICIPALITY_SILVER}) WHERE ref_month = '2025-10'
"""
ROW_FINGERPRINT = _month(SILVER_ESTABLISHMENTS_HASHED, "2025-12", f"{_KEYS}, sys_vlrhash")
DEDUPLICATE_BY_KEY = _month(KEPT_ESTABLISHMENTS, "2025-10")
FIRST_LOAD_GOLD = _month(KEPT_ESTABLISHMENTS, "2025-08")
FIRST_LOAD_MUNICIPALITIES = _month(KEPT_MUNICIPALITIES, "2025-08")

ACTIVE_ESTABLISHMENTS_REPORT = f"""
WITH e AS ({REPLAYED_ESTABLISHMENT_GOLD}), m AS ({REPLAYED_MUNICIPALITY_GOLD})
SELECT e.identificador_matriz_filial, count(*)::BIGINT AS quantidade
FROM e JOIN m ON TRY_CAST(trim(e.idMunicipio, ' \t\n\r') AS BIGINT) = m.idMunicipio
WHERE e.situacao_cadastral = 'ATIVA' AND m.txtMunicipio = 'SAO PAULO'
  AND regexp_full_match(e.idMunicipio, '\\s*[+-]?[0-9]+\\s*')
GROUP BY 1
"""

STATUS_BY_STATE = f"""
SELECT uf, situacao_cadastral, count(*)::BIGINT AS establishments
FROM ({REPLAYED_ESTABLISHMENT_GOLD}) GROUP BY 1, 2
"""

ACTIVITY_CODE_COUNTS = f"""
SELECT cnae_fiscal_principal, count(*)::BIGINT AS establishments
FROM ({REPLAYED_ESTABLISHMENT_GOLD}) WHERE situacao_cadastral = 'ATIVA' GROUP BY 1
"""

COMPANY_ESTABLISHMENT_COUNTS = f"""
SELECT cnpj_basico, count(*)::BIGINT AS establishments,
       count_if(identificador_matriz_filial = 'SIM')::BIGINT AS head_offices,
       count_if(situacao_cadastral = 'ATIVA')::BIGINT AS active
FROM ({REPLAYED_ESTABLISHMENT_GOLD}) WHERE cnpj_basico IS NOT NULL GROUP BY 1
"""

SNAPSHOT_STATUS_COUNTS = f"""
SELECT ref_month, situacao_cadastral, count(*)::BIGINT AS key_count
FROM ({KEPT_ESTABLISHMENTS}) GROUP BY 1, 2
"""

DUPLICATE_KEY_REPORT = f"""
SELECT ref_month, {_KEYS}, count(*)::BIGINT AS row_count, count(DISTINCT sys_vlrhash)::BIGINT AS versions
FROM ({SILVER_ESTABLISHMENTS_HASHED}) GROUP BY ref_month, {_KEYS} HAVING count(*) > 1
"""

PARSE_REGISTRY_DATES = """
SELECT column_name, raw_value,
       CASE WHEN regexp_full_match(raw_value, '[0-9]{8}') THEN try_strptime(raw_value, '%Y%m%d')::DATE END AS parsed,
       count(*)::BIGINT AS row_count
FROM (
    SELECT 'data_situacao_cadastral' AS column_name, data_situacao_cadastral AS raw_value FROM establishment_raw
    UNION ALL SELECT 'data_inicio_atividade', data_inicio_atividade FROM establishment_raw
    UNION ALL SELECT 'data_situacao_especial', data_situacao_especial FROM establishment_raw
) GROUP BY 1, 2
"""

CAST_MUNICIPALITY_CODES = """
SELECT idMunicipio AS raw_value,
       CASE WHEN regexp_full_match(idMunicipio, '\\s*[+-]?[0-9]+\\s*')
            THEN TRY_CAST(trim(idMunicipio, ' \t\n\r') AS BIGINT) END AS code,
       count(*)::BIGINT AS row_count
FROM municipality_raw GROUP BY 1
"""

SHARD_LOAD_REPORT = """
SELECT source_file, any_value(table_name) AS table_name, any_value(ref_month) AS ref_month,
       count(*)::BIGINT AS row_count, count(malformed_line)::BIGINT AS short_rows
FROM (
    SELECT 'tb_estabelecimentos' AS table_name, source_file, ref_month, malformed_line FROM establishment_raw
    UNION ALL
    SELECT 'tb_municipios', source_file, ref_month, malformed_line FROM municipality_raw
) GROUP BY source_file
"""

FILE_ROUTING = """
SELECT path,
       CASE WHEN starts_with(regexp_extract(path, '([^/]*)$', 1), 'Municipios') THEN 'tb_municipios'
            ELSE 'tb_estabelecimentos' END AS table_name
FROM landing_listing
WHERE starts_with(regexp_extract(path, '([^/]*)$', 1), 'Municipios')
   OR starts_with(regexp_extract(path, '([^/]*)$', 1), 'Estabelecimentos')
"""

_MONTH_COUNTS = """
SELECT '{table}' AS table_name, ref_month,
       count_if(NOT __complete OR __prev IS NULL)::BIGINT AS new_rows,
       count_if(coalesce(__complete AND __prev <> sys_vlrhash, false))::BIGINT AS changed_rows,
       count_if(coalesce(__complete AND __prev = sys_vlrhash, false))::BIGINT AS unchanged_rows
FROM (SELECT ref_month, sys_vlrhash, ({present}) AS __complete,
             lag(sys_vlrhash) OVER (PARTITION BY {keys}, ({present}) ORDER BY ref_month) AS __prev
      FROM ({kept}))
GROUP BY ref_month
"""

ESTABLISHMENT_CHANGE_COUNTS = f"""
SELECT *, (sum(new_rows) OVER (ORDER BY ref_month))::BIGINT AS gold_rows
FROM ({_MONTH_COUNTS.format(table='tb_estabelecimentos', present=_KEYS_PRESENT, keys=_KEYS,
                            kept=KEPT_ESTABLISHMENTS)})
"""

MUNICIPALITY_CHANGE_COUNTS = f"""
SELECT *, (sum(new_rows) OVER (ORDER BY ref_month))::BIGINT AS gold_rows
FROM ({_MONTH_COUNTS.format(table='tb_municipios', present='idMunicipio IS NOT NULL', keys='idMunicipio',
                            kept=KEPT_MUNICIPALITIES)})
"""

CHANGE_COUNTS_BY_MONTH = f"{ESTABLISHMENT_CHANGE_COUNTS} UNION ALL {MUNICIPALITY_CHANGE_COUNTS}"


_KEY_JOIN = " AND ".join(f"s.{k} = g.{k}" for k in ESTABLISHMENT_KEYS)
_STATUS_CASE = ("CASE WHEN g.cnpj_basico IS NULL THEN 'NOVO' WHEN s.sys_vlrhash <> g.sys_vlrhash "
                "THEN 'ATUALIZADO' ELSE 'TRATADO_ANTERIORMENTE' END")

CLASSIFY_ESTABLISHMENTS = f"""
WITH g AS ({FIRST_LOAD_GOLD}), s AS ({_month(SILVER_ESTABLISHMENTS_HASHED, "2025-09")})
SELECT s.*, {_STATUS_CASE} AS txtControleAtualizacao
FROM s LEFT JOIN g ON {_KEY_JOIN}
"""

MUNICIPALITY_SILVER_HASHED = f"""
SELECT idMunicipio, txtMunicipio, sys_datimportacao, sys_datatualizacao,
       sha256(concat_ws('||', idMunicipio::VARCHAR, txtMunicipio)) AS sys_vlrhash, ref_month
FROM ({MUNICIPALITY_SILVER})
"""

CLASSIFY_MUNICIPALITIES = f"""
WITH g AS ({FIRST_LOAD_MUNICIPALITIES}), s AS ({_month(MUNICIPALITY_SILVER_HASHED, "2025-09")})
SELECT s.*, CASE WHEN g.idMunicipio IS NULL THEN 'NOVO' WHEN s.sys_vlrhash <> g.sys_vlrhash
                 THEN 'ATUALIZADO' ELSE 'TRATADO_ANTERIORMENTE' END AS txtControleAtualizacao
FROM s LEFT JOIN g ON s.idMunicipio = g.idMunicipio
"""

UPSERT_ESTABLISHMENTS = replayed_establishments("2025-09")
UPSERT_MUNICIPALITIES = replayed_municipalities("2025-09")

# Kept rows of 2025-09 with their status against the first load of 2025-08.
_KEPT_CLASSIFIED_2025_09 = f"""
WITH g AS ({FIRST_LOAD_GOLD}), s AS ({_month(KEPT_ESTABLISHMENTS, "2025-09")})
SELECT s.*, {_STATUS_CASE} AS txtControleAtualizacao
FROM s LEFT JOIN g ON {_KEY_JOIN}
"""

SPLIT_CHANGES = f"""
SELECT * FROM ({_KEPT_CLASSIFIED_2025_09}) WHERE txtControleAtualizacao IN ('NOVO', 'ATUALIZADO')
"""

APPLY_UPDATES = f"""
WITH g AS ({FIRST_LOAD_GOLD}),
u AS (SELECT * FROM ({_KEPT_CLASSIFIED_2025_09}) WHERE txtControleAtualizacao = 'ATUALIZADO')
SELECT {", ".join(f"g.{k} AS {k}" for k in ESTABLISHMENT_KEYS)},
       {", ".join(f"coalesce(u.{c}, g.{c}) AS {c}" for c in _EST_SILVER if c not in ESTABLISHMENT_KEYS)},
       coalesce(u.sys_datimportacao, g.sys_datimportacao) AS sys_datimportacao,
       CASE WHEN u.cnpj_basico IS NOT NULL THEN TIMESTAMP '2025-09-05 08:00:00'
            ELSE g.sys_datatualizacao END AS sys_datatualizacao,
       coalesce(u.sys_vlrhash, g.sys_vlrhash) AS sys_vlrhash
FROM g LEFT JOIN u ON {" AND ".join(f"u.{k} = g.{k}" for k in ESTABLISHMENT_KEYS)}
"""

SNAPSHOT_TARGET_LOOKUP = f"""
WITH g AS ({FIRST_LOAD_GOLD}), s AS ({_month(SILVER_ESTABLISHMENTS_HASHED, "2025-09")})
SELECT {", ".join(f"s.{k}" for k in ESTABLISHMENT_KEYS)}, s.sys_vlrhash, g.sys_vlrhash AS gold_vlrhash
FROM s LEFT JOIN g ON {_KEY_JOIN}
"""

SNAPSHOT_DIFF = f"""
WITH a AS (SELECT * FROM ({_month(KEPT_ESTABLISHMENTS, "2025-12")}) WHERE {_KEYS_PRESENT}),
     b AS (SELECT * FROM ({_month(KEPT_ESTABLISHMENTS, "2026-01")}) WHERE {_KEYS_PRESENT})
SELECT {", ".join(f"coalesce(a.{k}, b.{k}) AS {k}" for k in ESTABLISHMENT_KEYS)},
       CASE WHEN a.sys_vlrhash IS NULL THEN 'added' WHEN b.sys_vlrhash IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       a.sys_vlrhash AS old_vlrhash, b.sys_vlrhash AS new_vlrhash
FROM a FULL OUTER JOIN b ON {" AND ".join(f"a.{k} = b.{k}" for k in ESTABLISHMENT_KEYS)}
WHERE a.sys_vlrhash IS DISTINCT FROM b.sys_vlrhash
"""

STATUS_TRANSITIONS = f"""
WITH k AS (SELECT *, year(strptime(ref_month || '-01', '%Y-%m-%d')) * 12
                     + month(strptime(ref_month || '-01', '%Y-%m-%d')) AS m
           FROM ({KEPT_ESTABLISHMENTS}) WHERE {_KEYS_PRESENT})
SELECT cur.ref_month, prev.situacao_cadastral AS from_status, cur.situacao_cadastral AS to_status,
       count(*)::BIGINT AS establishments
FROM k cur JOIN k prev ON {" AND ".join(f"cur.{k} = prev.{k}" for k in ESTABLISHMENT_KEYS)}
     AND prev.m = cur.m - 1
WHERE prev.situacao_cadastral <> cur.situacao_cadastral
GROUP BY 1, 2, 3
"""

MUNICIPALITY_NAME_CHANGES = f"""
WITH k AS (SELECT * FROM ({KEPT_MUNICIPALITIES}) WHERE idMunicipio IS NOT NULL),
seq AS (SELECT *, lag(sys_vlrhash) OVER (PARTITION BY idMunicipio ORDER BY ref_month) AS prev FROM k),
applied AS (SELECT * FROM seq WHERE prev IS NULL OR prev <> sys_vlrhash),
changed AS (SELECT * FROM seq WHERE prev <> sys_vlrhash)
SELECT c.ref_month, c.idMunicipio,
       (SELECT arg_max(a.txtMunicipio, a.ref_month) FROM applied a
        WHERE a.idMunicipio = c.idMunicipio AND a.ref_month < c.ref_month AND a.txtMunicipio IS NOT NULL) AS old_name,
       c.txtMunicipio AS new_name
FROM changed c
"""

_ESTABLISHMENT_CODE = ("CASE WHEN regexp_full_match(e.idMunicipio, '\\s*[+-]?[0-9]+\\s*') "
                       "THEN TRY_CAST(trim(e.idMunicipio, ' \t\n\r') AS BIGINT) END")

DIMENSION_JOIN_CITY = f"""
WITH e AS ({REPLAYED_ESTABLISHMENT_GOLD}), m AS ({REPLAYED_MUNICIPALITY_GOLD})
SELECT {", ".join(f"e.{k}" for k in ESTABLISHMENT_KEYS)}, e.idMunicipio, m.idMunicipio AS municipality_id
FROM e JOIN m ON {_ESTABLISHMENT_CODE} = m.idMunicipio
WHERE e.situacao_cadastral = 'ATIVA' AND m.txtMunicipio = 'SAO PAULO'
"""

ACTIVE_BY_MUNICIPALITY = f"""
WITH e AS ({REPLAYED_ESTABLISHMENT_GOLD}), m AS ({REPLAYED_MUNICIPALITY_GOLD})
SELECT m.idMunicipio, m.txtMunicipio, e.identificador_matriz_filial, count(*)::BIGINT AS quantidade
FROM e JOIN m ON {_ESTABLISHMENT_CODE} = m.idMunicipio
WHERE e.situacao_cadastral = 'ATIVA'
GROUP BY 1, 2, 3
"""

ORPHAN_MUNICIPALITY_CODES = f"""
WITH e AS ({REPLAYED_ESTABLISHMENT_GOLD}), m AS ({REPLAYED_MUNICIPALITY_GOLD})
SELECT e.idMunicipio, count(*)::BIGINT AS row_count
FROM e WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.idMunicipio IS NOT NULL AND m.idMunicipio = {_ESTABLISHMENT_CODE})
GROUP BY 1
"""

DOUBLE_FLAG_ESTABLISHMENTS = f"""
SELECT cnpj_basico, cnpj_ordem, cnpj_dv, count(*)::BIGINT AS row_count
FROM ({REPLAYED_ESTABLISHMENT_GOLD})
WHERE cnpj_basico IS NOT NULL AND cnpj_ordem IS NOT NULL AND cnpj_dv IS NOT NULL
GROUP BY 1, 2, 3
HAVING count_if(identificador_matriz_filial = 'SIM') > 0 AND count_if(identificador_matriz_filial = 'NAO') > 0
"""

GOLD_DUPLICATE_KEYS = f"""
SELECT {_KEYS}, count(*)::BIGINT AS row_count FROM ({REPLAYED_ESTABLISHMENT_GOLD})
WHERE {_KEYS_PRESENT} GROUP BY {_KEYS} HAVING count(*) > 1
"""

ABSENT_FROM_LATEST_SNAPSHOT = f"""
WITH e AS ({REPLAYED_ESTABLISHMENT_GOLD}),
l AS (SELECT * FROM ({SILVER_ESTABLISHMENTS_HASHED})
      WHERE ref_month = (SELECT max(ref_month) FROM establishment_raw))
SELECT {_KEYS}, situacao_cadastral, sys_datimportacao, sys_datatualizacao FROM e
WHERE {_KEYS_PRESENT}
  AND NOT EXISTS (SELECT 1 FROM l WHERE {" AND ".join(f"l.{k} = e.{k}" for k in ESTABLISHMENT_KEYS)})
"""

APPROX_TOP_ACTIVITY_CODES = f"""
WITH a AS (SELECT * FROM ({REPLAYED_ESTABLISHMENT_GOLD}) WHERE situacao_cadastral = 'ATIVA')
SELECT cnae_fiscal_principal, count(*)::DOUBLE AS establishments FROM a
WHERE cnae_fiscal_principal IS NOT NULL
GROUP BY 1 HAVING count(*) >= 0.01 * (SELECT count(*) FROM a)
"""

CLEAN_CNPJ_IDENTIFIERS = """
SELECT DISTINCT cnpj_basico AS raw_basico, cnpj_ordem AS raw_ordem, cnpj_dv AS raw_dv,
       regexp_replace(cnpj_basico, '[^0-9]', '', 'g') AS cnpj_basico,
       regexp_replace(cnpj_ordem, '[^0-9]', '', 'g') AS cnpj_ordem,
       regexp_replace(cnpj_dv, '[^0-9]', '', 'g') AS cnpj_dv,
       substr(regexp_replace(cnpj_basico, '[^0-9]', '', 'g'), 1, 2) || '.'
       || substr(regexp_replace(cnpj_basico, '[^0-9]', '', 'g'), 3, 3) || '.'
       || substr(regexp_replace(cnpj_basico, '[^0-9]', '', 'g'), 6, 3) || '/'
       || regexp_replace(cnpj_ordem, '[^0-9]', '', 'g') || '-' || regexp_replace(cnpj_dv, '[^0-9]', '', 'g')
       AS cnpj_completo
FROM establishment_raw
"""

DECODE_STATUS_AND_FLAG = f"""
SELECT 'situacao_cadastral' AS column_name, situacao_cadastral AS raw_value,
       {_status("situacao_cadastral")} AS label, count(*)::BIGINT AS row_count
FROM establishment_raw GROUP BY 2
UNION ALL
SELECT 'identificador_matriz_filial', identificador_matriz_filial,
       CASE WHEN identificador_matriz_filial = '1' THEN 'SIM' ELSE 'NAO' END, count(*)::BIGINT
FROM establishment_raw GROUP BY 2
"""

NORMALIZE_REGISTRY_TEXT = f"""
SELECT nome_fantasia AS raw_value, {_norm("nome_fantasia")} AS normalized, count(*)::BIGINT AS row_count
FROM establishment_raw GROUP BY 1
"""

CLEAN_CONTACT_DIGITS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS raw_value, {_digits(c)} AS digits, count(*)::BIGINT AS row_count "
    f"FROM establishment_raw WHERE {c} IS NOT NULL GROUP BY 2"
    for c in ("cep", "telefone_1", "telefone_2", "fax"))

SHORT_LINE_REPORT = """
SELECT 'tb_estabelecimentos' AS table_name, source_file, malformed_line,
       len(string_split(malformed_line, ';'))::INT AS fields
FROM establishment_raw WHERE malformed_line IS NOT NULL
UNION ALL
SELECT 'tb_municipios', source_file, malformed_line, len(string_split(malformed_line, ';'))::INT
FROM municipality_raw WHERE malformed_line IS NOT NULL
"""

# Archives a load would read: per month folder and prefix, the unnumbered
# archive and the numbered shards from 0 up to the first gap.
DISCOVERED_ARCHIVES = r"""
WITH f AS (
    SELECT path, size_bytes, modification_time,
           regexp_extract(path, '^(\d{4}-\d{2})/[^/]*$', 1) AS ref_month,
           regexp_extract(path, '([^/]*)$', 1) AS name
    FROM landing_listing
),
r AS (
    SELECT *, CASE WHEN starts_with(name, 'Municipios') THEN 'Municipios'
                   WHEN starts_with(name, 'Estabelecimentos') THEN 'Estabelecimentos' END AS prefix
    FROM f WHERE ref_month <> ''
),
c AS (
    SELECT *, CASE WHEN prefix = 'Municipios' THEN 'tb_municipios' ELSE 'tb_estabelecimentos' END AS table_name,
           CASE WHEN regexp_full_match(substr(name, length(prefix) + 1), '(0|[1-9][0-9]{0,8})\.zip')
                THEN TRY_CAST(regexp_extract(substr(name, length(prefix) + 1), '^([0-9]+)', 1) AS INT) END AS shard,
           substr(name, length(prefix) + 1) = '.zip' AS unnumbered
    FROM r WHERE prefix IS NOT NULL
),
numbered AS (
    SELECT * FROM c WHERE shard IS NOT NULL
    QUALIFY shard = row_number() OVER (PARTITION BY ref_month, prefix ORDER BY shard) - 1
)
SELECT path, size_bytes, modification_time, ref_month, prefix, shard, table_name FROM c WHERE unnumbered
UNION ALL
SELECT path, size_bytes, modification_time, ref_month, prefix, shard, table_name FROM numbered
"""

SHARD_DISCOVERY = f"SELECT path, ref_month, prefix, shard, table_name FROM ({DISCOVERED_ARCHIVES})"

LANDING_MONTH_SUMMARY = f"""
SELECT ref_month, table_name, count(*)::BIGINT AS archives, sum(size_bytes)::BIGINT AS bytes,
       min(modification_time) AS first_landed, max(modification_time) AS last_landed
FROM ({DISCOVERED_ARCHIVES}) GROUP BY 1, 2
"""

SNAPSHOT_MONTH_SELECTION = f"""
WITH q AS (SELECT DISTINCT ON (request_id, attempt) * FROM refresh_requests),
a AS (
    SELECT request_id, attempt,
           CASE WHEN requested_month IS NULL THEN strftime(logical_date AT TIME ZONE 'UTC', '%Y-%m')
                WHEN regexp_full_match(requested_month, '[0-9]{{4}}-[0-9]{{1,2}}')
                     AND TRY_CAST(split_part(requested_month, '-', 2) AS INT) BETWEEN 1 AND 12
                THEN split_part(requested_month, '-', 1) || '-'
                     || lpad(CAST(TRY_CAST(split_part(requested_month, '-', 2) AS INT) AS VARCHAR), 2, '0')
           END AS asked_month
    FROM q
),
months AS (SELECT DISTINCT ref_month FROM ({DISCOVERED_ARCHIVES}))
SELECT request_id, attempt, asked_month,
       (SELECT max(ref_month) FROM months
        WHERE ref_month <= asked_month
          AND ref_month >= strftime(strptime(asked_month || '-01', '%Y-%m-%d') - INTERVAL 2 MONTH, '%Y-%m'))
       AS chosen_month
FROM a
"""

CHANGE_SUMMARY = f"""
SELECT table_name, new_rows, changed_rows, unchanged_rows FROM ({ESTABLISHMENT_CHANGE_COUNTS}) WHERE ref_month = '2025-09'
UNION ALL
SELECT table_name, new_rows, changed_rows, unchanged_rows FROM ({MUNICIPALITY_CHANGE_COUNTS}) WHERE ref_month = '2025-09'
"""

# Query name -> statement, for the queries whose result SQL states exactly.
ESTABLISHMENT_TIMELINE = f"""
WITH seq AS (
    SELECT *, lag(sys_vlrhash) OVER (PARTITION BY {_KEYS} ORDER BY ref_month) AS __prev
    FROM ({KEPT_ESTABLISHMENTS}) WHERE {_KEYS_PRESENT}
)
SELECT {_KEYS},
       {", ".join(f"last_value({c} IGNORE NULLS) OVER w AS {c}" for c in _EST_SILVER if c not in ESTABLISHMENT_KEYS)},
       sys_datimportacao, CASE WHEN __prev IS NOT NULL THEN sys_datimportacao END AS sys_datatualizacao, sys_vlrhash,
       ref_month AS valid_from, lead(ref_month) OVER (PARTITION BY {_KEYS} ORDER BY ref_month) AS valid_until
FROM seq WHERE __prev IS NULL OR __prev <> sys_vlrhash
WINDOW w AS (PARTITION BY {_KEYS} ORDER BY ref_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

SURVIVAL_BY_START_YEAR = f"""
WITH e AS (
    SELECT year(data_inicio_atividade) AS start_year,
           CASE WHEN situacao_cadastral = 'BAIXADA' THEN year(data_situacao_cadastral) ELSE 9999 END AS closed
    FROM ({REPLAYED_ESTABLISHMENT_GOLD})
    WHERE year(data_inicio_atividade) <= 2025
      AND (situacao_cadastral IS DISTINCT FROM 'BAIXADA' OR data_situacao_cadastral IS NOT NULL)
)
SELECT start_year::INTEGER, k::INTEGER AS years_after, count(*)::BIGINT AS started,
       count_if(closed > start_year + k)::BIGINT AS surviving, count_if(closed > start_year + k) / count(*) AS survival_rate
FROM e, range(0, 2026) r(k) WHERE start_year + k <= 2025 GROUP BY 1, 2
"""

_CHECK_SUM = " + ".join(f"substr(n, {k + 1}, 1)::INTEGER * {w}" for k, w in enumerate((5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)))
_SECOND_SUM = " + ".join(f"substr(n, {k + 1}, 1)::INTEGER * {w}" for k, w in enumerate((6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3)))
CHECK_DIGIT_AUDIT = f"""
WITH e AS (
    SELECT DISTINCT cnpj_basico, cnpj_ordem, cnpj_dv,
           CASE WHEN length(cnpj_basico) = 8 AND length(cnpj_ordem) = 4 THEN cnpj_basico || cnpj_ordem END AS n
    FROM ({REPLAYED_ESTABLISHMENT_GOLD}) WHERE cnpj_basico || cnpj_ordem || cnpj_dv IS NOT NULL
),
a AS (SELECT *, CASE WHEN ({_CHECK_SUM}) % 11 < 2 THEN 0 ELSE 11 - ({_CHECK_SUM}) % 11 END AS x FROM e),
b AS (SELECT *, CASE WHEN ({_SECOND_SUM} + 2 * x) % 11 < 2 THEN 0 ELSE 11 - ({_SECOND_SUM} + 2 * x) % 11 END AS y FROM a)
SELECT cnpj_basico, cnpj_ordem, cnpj_dv, CASE WHEN n IS NOT NULL THEN x::VARCHAR || y::VARCHAR END AS expected_dv
FROM b WHERE n IS NULL OR cnpj_dv <> x::VARCHAR || y::VARCHAR
"""

MUNICIPALITY_ORPHANS_BY_MONTH = f"""
WITH e AS (
    SELECT DISTINCT ref_month, idMunicipio, {_KEYS}, {_ESTABLISHMENT_CODE} AS code FROM ({SILVER_ESTABLISHMENTS}) e
),
m AS (SELECT DISTINCT ref_month, idMunicipio FROM ({MUNICIPALITY_SILVER})),
f AS (SELECT x.ref_month, max(m.ref_month) AS municipality_month
      FROM (SELECT DISTINCT ref_month FROM e) x LEFT JOIN m ON m.ref_month <= x.ref_month GROUP BY 1)
SELECT ref_month, e.idMunicipio, municipality_month, count(*)::BIGINT AS establishments
FROM e JOIN f USING (ref_month)
WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.ref_month = municipality_month AND m.idMunicipio = e.code)
GROUP BY 1, 2, 3
"""

GOLD_ROLLBACK = replayed_establishments("2025-11")

QUERY_SQL = {
    "establishment_timeline": ESTABLISHMENT_TIMELINE,
    "survival_by_start_year": SURVIVAL_BY_START_YEAR,
    "check_digit_audit": CHECK_DIGIT_AUDIT,
    "municipality_orphans_by_month": MUNICIPALITY_ORPHANS_BY_MONTH,
    "gold_rollback": GOLD_ROLLBACK,
    "standardize_establishments": STANDARDIZE_ESTABLISHMENTS,
    "standardize_municipalities": STANDARDIZE_MUNICIPALITIES,
    "row_fingerprint": ROW_FINGERPRINT,
    "deduplicate_by_key": DEDUPLICATE_BY_KEY,
    "first_load_gold": FIRST_LOAD_GOLD,
    "first_load_municipalities": FIRST_LOAD_MUNICIPALITIES,
    "optional_table_read": FIRST_LOAD_GOLD,
    "replay_establishment_history": REPLAYED_ESTABLISHMENT_GOLD,
    "replay_municipality_history": REPLAYED_MUNICIPALITY_GOLD,
    "rebuild_establishment_gold": REPLAYED_ESTABLISHMENT_GOLD,
    "snapshot_status_counts": SNAPSHOT_STATUS_COUNTS,
    "duplicate_key_report": DUPLICATE_KEY_REPORT,
    "parse_registry_dates": PARSE_REGISTRY_DATES,
    "cast_municipality_codes": CAST_MUNICIPALITY_CODES,
    "change_counts_by_month": CHANGE_COUNTS_BY_MONTH,
    "classify_establishments": CLASSIFY_ESTABLISHMENTS,
    "classify_municipalities": CLASSIFY_MUNICIPALITIES,
    "upsert_establishments": UPSERT_ESTABLISHMENTS,
    "upsert_municipalities": UPSERT_MUNICIPALITIES,
    "split_changes": SPLIT_CHANGES,
    "apply_updates": APPLY_UPDATES,
    "staged_table_replace": APPLY_UPDATES,
    "snapshot_target_lookup": SNAPSHOT_TARGET_LOOKUP,
    "snapshot_diff": SNAPSHOT_DIFF,
    "status_transitions": STATUS_TRANSITIONS,
    "municipality_name_changes": MUNICIPALITY_NAME_CHANGES,
    "clean_cnpj_identifiers": CLEAN_CNPJ_IDENTIFIERS,
    "decode_status_and_flag": DECODE_STATUS_AND_FLAG,
    "normalize_registry_text": NORMALIZE_REGISTRY_TEXT,
    "clean_contact_digits": CLEAN_CONTACT_DIGITS,
    "change_summary": CHANGE_SUMMARY,
}
