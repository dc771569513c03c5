"""The raw input tables and their declared column types.

Each table is one Parquet dataset under a source folder. Reading casts every
declared column by name, so a file written with a narrower or reordered schema
still gives the documented types; Catalyst prunes unused columns and pushes
filters into the Parquet scan.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Exported sales lines, one row per line; nothing is cleaned.
SALE_RECORDS = {
    "id_venda": "string",
    "data": "string",
    "canal": "string",
    "tipo_pagamento": "string",
    "estado": "string",
    "cidade": "string",
    "produto": "string",
    "quantidade": "bigint",
    "valor_unitario": "double",
    "custo_unitario": "double",
    "categoria_produto": "string",
    "id_parceiro": "string",
    "id_cliente": "string",
    "genero_cliente": "string",
    "data_nascimento_cliente": "string",
    "feedback_cliente": "string",
    "status_entrega": "string",
    "cupom_utilizado": "string",
    "flag_primeira_compra": "string",
}

# Monthly revenue target per state.
STATE_TARGETS = {
    "ano": "int",
    "mes": "int",
    "estado": "string",
    "meta_faturamento_mensal": "double",
}

# One row per data line of a daily payment file; values are the text as sent.
PAYMENT_ROWS = {
    "arquivo": "string",
    "linha": "bigint",
    "cpf_cliente": "string",
    "id_contrato": "string",
    "data_pagamento": "string",
    "data_vencimento": "string",
    "valor_pago": "string",
    "canal_pagamento": "string",
}

# One row per received payment file.
PAYMENT_FILES = {
    "arquivo": "string",
    "recebido_em": "timestamp_ntz",
    "colunas": "array<string>",
    "tamanho_bytes": "bigint",
}

# One row per page fetched from the users API.
USER_PAGES = {
    "page_offset": "bigint",
    "page_limit": "int",
    "fetched_at": "timestamp_ntz",
    "body": "string",
}

SCHEMAS = {
    "sale_records": SALE_RECORDS,
    "state_targets": STATE_TARGETS,
    "payment_rows": PAYMENT_ROWS,
    "payment_files": PAYMENT_FILES,
    "user_pages": USER_PAGES,
}


def table_path(source_dir: str, name: str) -> str:
    """Location of table ``name`` under ``source_dir``."""
    return posixpath.join(source_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read table ``name`` with its declared column types.

    A declared column missing from the files reads as null, so older exports
    without an optional column (``canal_pagamento``) still load.
    """
    raw = spark.read.parquet(table_path(source_dir, name))
    declared = SCHEMAS.get(name)
    if declared is None:
        return raw
    present = set(raw.columns)
    cols = [
        (F.col(c) if c in present else F.lit(None)).cast(t).alias(c)
        for c, t in declared.items()
    ]
    return raw.select(*cols)
