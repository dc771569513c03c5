"""Cleaning and enrichment of exported sales lines.

The steps, in order: canonical city names, missing unit prices filled with the
product's mean price, a flag for quantity typing errors, the order time parsed
with year and month, and revenue, cost and margin per line. Every input line is
kept, repeated lines included.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balcao.functions.dates import parse_strict_timestamp, require_timestamp
from balcao.functions.text import canonicalize
from balcao.operators.joins import DEFAULT_MAX_BROADCAST_ROWS, checked_broadcast

# City spellings typed by sellers and the canonical name each one stands for.
CITY_ALIASES = {
    "Belo Horisonte": "Belo Horizonte",
    "BH": "Belo Horizonte",
    "Brasilia": "Brasília",
    "Rio de Janero": "Rio de Janeiro",
    "Rio de Janeiro/RJ": "Rio de Janeiro",
    "SP - São Paulo": "São Paulo",
    "Sao Paolo": "São Paulo",
    "Sâo Paulo": "São Paulo",
}

# Headers of the original sales export and the column name each one loads into.
SALES_HEADER_RENAMES = {
    "ID venda": "id_venda",
    "Data": "data",
    "Canal": "canal",
    "Tipo_pagamento": "tipo_pagamento",
    "Estado": "estado",
    "Cidade": "cidade",
    "Produto": "produto",
    "Quantidade": "quantidade",
    "Valor_Unitario": "valor_unitario",
    "Custo_Unitario": "custo_unitario",
    "Categoria_Produto": "categoria_produto",
    "ID_Parceiro": "id_parceiro",
    "ID_Cliente": "id_cliente",
    "Genero_Cliente": "genero_cliente",
    "Data_Nascimento_Cliente": "data_nascimento_cliente",
    "Feedback_Cliente": "feedback_cliente",
    "Status_Entrega": "status_entrega",
    "Cupom_Utilizado": "cupom_utilizado",
    "Flag_Primeira_Compra": "flag_primeira_compra",
}

# Columns of the cleaned sales table, in order, with their types.
SALES_COLUMNS = {
    "id_venda": "string",
    "data": "timestamp_ntz",
    "ano": "int",
    "mes": "int",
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
    "flag_outlier_qtd": "int",
    "receita": "double",
    "custo": "double",
    "margem": "double",
}

# Columns of the monthly targets table, in file order.
TARGET_COLUMNS = {
    "ano": "int",
    "mes": "int",
    "estado": "string",
    "meta_faturamento_mensal": "double",
}

OUTLIER_QUANTITY = 100


def conform(df: DataFrame, renames: Mapping[str, str] = SALES_HEADER_RENAMES) -> DataFrame:
    """Rename export headers to column names; columns not in ``renames`` are dropped."""
    present = set(df.columns)
    missing = [h for h in renames if h not in present]
    if missing:
        raise ValueError(f"sales export lacks headers: {missing}")
    return df.select(*[F.col(f"`{h}`").alias(name) for h, name in renames.items()])


def conform_by_position(df: DataFrame, columns: Mapping[str, str] = TARGET_COLUMNS) -> DataFrame:
    """Bind the first ``len(columns)`` columns by position, ignoring their headers, and cast them."""
    if len(df.columns) < len(columns):
        raise ValueError(f"expected {len(columns)} columns, found {len(df.columns)}")
    firsts = df.columns[: len(columns)]
    return df.select(
        *[F.col(f"`{src}`").cast(t).alias(name) for src, (name, t) in zip(firsts, columns.items())]
    )


def product_price_means(sales: DataFrame, product: str = "produto", price: str = "valor_unitario") -> DataFrame:
    """Mean of the non-null prices per non-null product, as ``(product, _mean_price)``.

    Products without any price are left out. Spark combines partial sums on
    each executor before the shuffle, so a product holding a large share of the
    lines does not load one task.
    """
    return (
        sales.where(F.col(product).isNotNull())
        .groupBy(product)
        .agg(F.avg(price).alias("_mean_price"))
        .where(F.col("_mean_price").isNotNull())
    )


def impute_group_mean(
    sales: DataFrame,
    col: str = "valor_unitario",
    by: str = "produto",
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Fill a null ``col`` with the mean of ``col`` over all lines of the same non-null ``by``.

    The means are computed once and their row count checked. Up to
    ``max_broadcast_rows`` they are broadcast and every line is filled in one
    pass without a shuffle. Above it only the lines that need a price are
    shuffled to the means; lines that already have one never move.
    """
    means, small = checked_broadcast(product_price_means(sales, by, col), max_broadcast_rows)
    if small:
        joined = sales.join(means, by, "left")
        return joined.withColumn(col, F.coalesce(F.col(col), F.col("_mean_price"))).drop("_mean_price")
    priced = sales.where(F.col(col).isNotNull())
    unpriced = (
        sales.where(F.col(col).isNull())
        .join(means, by, "left")
        .withColumn(col, F.col("_mean_price"))
        .drop("_mean_price")
    )
    return priced.unionByName(unpriced.select(*sales.columns))


def flag_outliers(col: str = "quantidade", threshold: int = OUTLIER_QUANTITY):
    """1 when the quantity is at least ``threshold``, else 0; null gives 0."""
    return F.when(F.col(col) >= threshold, 1).otherwise(0).cast("int")


def add_calendar(df: DataFrame, col: str = "data") -> DataFrame:
    """Parse ``col`` to a timestamp at second precision (failing on a bad value) and add ``ano`` and ``mes``."""
    parsed = require_timestamp(col)
    return (
        df.withColumn(col, parsed)
        .withColumn("ano", F.year(col).cast("int"))
        .withColumn("mes", F.month(col).cast("int"))
    )


def add_margin(df: DataFrame, qty: str = "quantidade", price: str = "valor_unitario", cost: str = "custo_unitario") -> DataFrame:
    """revenue = qty × price, cost = qty × unit cost, margin = revenue − cost; unrounded, nulls propagate."""
    return df.withColumns(
        {
            "receita": F.col(qty) * F.col(price),
            "custo": F.col(qty) * F.col(cost),
        }
    ).withColumn("margem", F.col("receita") - F.col("custo"))


def clean_sales(
    raw: DataFrame,
    aliases: Mapping[str, str] = CITY_ALIASES,
    outlier_quantity: int = OUTLIER_QUANTITY,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """The cleaned sales table: one row per raw line, columns as in ``SALES_COLUMNS``.

    A line whose order time does not parse fails the job.
    """
    df = raw.withColumn("cidade", canonicalize("cidade", aliases))
    df = impute_group_mean(df, "valor_unitario", "produto", max_broadcast_rows)
    df = df.withColumn("flag_outlier_qtd", flag_outliers("quantidade", outlier_quantity))
    df = add_calendar(df, "data")
    df = add_margin(df)
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in SALES_COLUMNS.items()])


def unparseable_dates(raw: DataFrame, col: str = "data") -> DataFrame:
    """Lines whose order time would fail :func:`add_calendar`; reads one column."""
    return raw.select(col).where(parse_strict_timestamp(col).isNull())


def without_outliers(sales: DataFrame) -> DataFrame:
    """Lines whose quantity is not a typing error; every indicator reads these."""
    return sales.where(F.col("flag_outlier_qtd") == 0)


def ecommerce(sales: DataFrame, channels: Sequence[str] = ("Ecomm mono", "Ecomm multi")) -> DataFrame:
    """Lines of the e-commerce channels, matched exactly."""
    return sales.where(F.col("canal").isin(list(channels)))
