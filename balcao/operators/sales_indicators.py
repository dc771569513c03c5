"""Sales indicators over the cleaned sales table and the monthly targets.

Every indicator reads lines without quantity typing errors unless it says
otherwise. Ratios are fractions taken from unrounded sums and rounded last;
money is rounded to two places. Each indicator aggregates before it joins, so
joins only ever meet one row per key on each side, and top-k selections run
on aggregated groups.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from balcao.functions.dates import month_label, period_label
from balcao.functions.numeric import money_sum, ratio, round_half_away
from balcao.functions.text import canonicalize, is_one_of
from balcao.operators.joins import materialize
from balcao.operators.sales import CITY_ALIASES, OUTLIER_QUANTITY, ecommerce, without_outliers

# Channels that count as e-commerce.
ECOMMERCE_CHANNELS = ("Ecomm mono", "Ecomm multi")

# Feedback texts that count as a complaint, matched exactly (final full stop included).
NEGATIVE_FEEDBACK = ("Suporte não responde.", "A entrega atrasou muito.", "O produto veio quebrado.")

BASE_YEAR = 2024
CURRENT_YEAR = 2025


def _money(col: str | Column) -> Column:
    return round_half_away(col, 2)


def _share_of_total(df: DataFrame, value: str, out: str, places: int) -> DataFrame:
    """Add ``out`` = ``value`` ÷ the sum of ``value`` over all rows of ``df``, rounded.

    ``df`` is an aggregate (one row per group). It is written once to the
    shared checkpoint folder, so the total, an uncorrelated scalar subquery
    handed to every task as one value, reads that small copy instead of
    scanning the sales lines a second time; no join or global window is needed.
    """
    df = materialize(df)
    total = df.select(F.sum(value)).scalar()
    return df.withColumn(out, round_half_away(ratio(F.col(value), total), places))


# ---------------------------------------------------------------- totals


def total_revenue(sales: DataFrame) -> DataFrame:
    """One row: all revenue of lines without quantity errors, rounded to 2 places."""
    return without_outliers(sales).agg(_money(money_sum("receita")).alias("receita"))


def total_target(targets: DataFrame) -> DataFrame:
    """One row: the sum of every target row, repeated rows included, rounded to 2 places."""
    return targets.agg(_money(money_sum("meta_faturamento_mensal")).alias("meta_total"))


# ------------------------------------------------------------ summary


def revenue_summary(sales: DataFrame, window_from: str | None = None) -> DataFrame:
    """Revenue and margin per (year, month, state, channel, category) over lines without quantity errors.

    A much smaller table with the columns the revenue indicators read
    (``ano``, ``mes``, ``estado``, ``canal``, ``categoria_produto``,
    ``receita``, ``margem``, ``flag_outlier_qtd``), so they can share one scan
    of the lines. Sums are exact decimals, so regrouping them gives the same
    totals as summing the lines; a group exists only when it has lines, so
    counting groups tells whether a year has lines. With ``window_from``,
    ``_in_window`` marks lines at or after that time.
    """
    lines = without_outliers(sales)
    window = (
        (F.col("data") >= F.lit(window_from).cast("timestamp_ntz")) if window_from is not None else F.lit(False)
    )
    return lines.groupBy(
        "ano", "mes", "estado", "canal", "categoria_produto", F.coalesce(window, F.lit(False)).alias("_in_window")
    ).agg(
        money_sum("receita").alias("receita"),
        money_sum("margem").alias("margem"),
        F.lit(0).alias("flag_outlier_qtd"),
    )


# ------------------------------------------------------- revenue vs target


def monthly_attainment(sales: DataFrame, targets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Revenue and target per ``(*by, ano, mes)``, joined where both sides have the key.

    Both sides are reduced to one row per key before the join, so repeated
    target rows are summed rather than multiplying revenue.
    """
    keys = [*by, "ano", "mes"]
    revenue = without_outliers(sales).groupBy(*keys).agg(money_sum("receita").alias("_receita"))
    target = targets.groupBy(*keys).agg(money_sum("meta_faturamento_mensal").alias("_meta"))
    return revenue.join(target, keys, "inner").withColumn(
        "_pct", round_half_away(ratio("_receita", "_meta"), 4)
    )


def revenue_vs_target(sales: DataFrame, targets: DataFrame) -> DataFrame:
    """Monthly revenue against that month's total target over all states, in time order."""
    joined = monthly_attainment(sales, targets)
    return joined.select(
        month_label("ano", "mes").alias("ano_mes"),
        _money("_receita").alias("receita"),
        _money("_meta").alias("meta"),
        F.col("_pct").alias("pct_atingimento"),
    ).orderBy("ano_mes")


def best_month(sales: DataFrame, targets: DataFrame) -> DataFrame:
    """The month with the highest rounded attainment; ties go to the earliest month."""
    joined = monthly_attainment(sales, targets)
    return (
        joined.orderBy(F.col("_pct").desc_nulls_last(), "ano", "mes")
        .limit(1)
        .select(period_label("ano", "mes").alias("periodo"), F.col("_pct").alias("atingimento"))
    )


def revenue_vs_target_by_state(sales: DataFrame, targets: DataFrame) -> DataFrame:
    """Revenue against target for every (state, year, month) present on both sides."""
    joined = monthly_attainment(sales, targets, by=("estado",))
    return joined.select(
        "estado",
        "ano",
        "mes",
        _money("_receita").alias("receita"),
        _money("_meta").alias("meta"),
        F.col("_pct").alias("pct_atingimento"),
    )


def top_attainment(
    sales: DataFrame,
    targets: DataFrame,
    by: str = "estado",
    n: int = 10,
    sales_from: str | None = None,
    target_months: tuple[tuple[int, int], tuple[int, int]] | None = None,
) -> DataFrame:
    """Attainment of the ``n`` groups with most revenue, chosen before targets are joined.

    ``sales_from`` (``YYYY-MM-DD HH:MM:SS``) keeps lines at or after that time;
    ``target_months`` = ``((y0, m0), (y1, m1))`` keeps targets of those months,
    both ends included. A chosen group without targets still uses up a place.
    """
    lines = without_outliers(sales)
    if sales_from is not None:
        lines = lines.where(F.col("data") >= F.lit(sales_from).cast("timestamp_ntz"))
    tg = targets
    if target_months is not None:
        (y0, m0), (y1, m1) = target_months
        month_index = F.col("ano") * 12 + F.col("mes")
        tg = tg.where(month_index.between(y0 * 12 + m0, y1 * 12 + m1))
    top = (
        lines.groupBy(by)
        .agg(money_sum("receita").alias("_receita"))
        .orderBy(F.col("_receita").desc_nulls_last(), F.col(by).asc_nulls_last())
        .limit(n)
    )
    target = tg.groupBy(by).agg(money_sum("meta_faturamento_mensal").alias("_meta"))
    # top holds at most n rows, a bound known before the query runs.
    joined = F.broadcast(top).join(target, by, "inner")
    return joined.select(
        by,
        _money("_receita").alias("receita"),
        _money("_meta").alias("meta"),
        round_half_away(ratio("_receita", "_meta"), 4).alias("pct_atingimento"),
        _money(F.col("_meta") - F.col("_receita")).alias("gap_absoluto"),
    ).orderBy(F.col("pct_atingimento").desc_nulls_last(), F.col(by).asc_nulls_last())


def top_by_revenue(sales: DataFrame, by: str = "estado", n: int = 10) -> DataFrame:
    """The ``n`` groups with most revenue, numbered 1..n; ties by key ascending, null last."""
    top = (
        without_outliers(sales)
        .groupBy(by)
        .agg(money_sum("receita").alias("_receita"))
        .orderBy(F.col("_receita").desc_nulls_last(), F.col(by).asc_nulls_last())
        .limit(n)
    )
    # The window sees at most n rows: the limit above bounds it.
    rank = F.row_number().over(
        Window.orderBy(F.col("_receita").desc_nulls_last(), F.col(by).asc_nulls_last())
    )
    return top.select(rank.cast("int").alias("posicao"), by, _money("_receita").alias("receita"))


# ------------------------------------------------------------------ growth


def _year_sums(lines: DataFrame, base: int, current: int) -> list[Column]:
    return [
        money_sum(F.when(F.col("ano") == base, F.col("receita"))).alias("_base"),
        money_sum(F.when(F.col("ano") == current, F.col("receita"))).alias("_current"),
        F.count_if(F.col("ano") == base).alias("_base_lines"),
        F.count_if(F.col("ano") == current).alias("_current_lines"),
    ]


def yoy_growth(sales: DataFrame, by: str, base: int = BASE_YEAR, current: int = CURRENT_YEAR) -> DataFrame:
    """Revenue growth from ``base`` to ``current`` per non-null ``by`` having lines in both years.

    One aggregation pass with conditional sums replaces a self join of two
    yearly aggregates.
    """
    lines = without_outliers(sales).where(F.col("ano").isin(base, current) & F.col(by).isNotNull())
    sums = lines.groupBy(by).agg(*_year_sums(lines, base, current))
    return (
        sums.where((F.col("_base_lines") > 0) & (F.col("_current_lines") > 0))
        .select(by, round_half_away(ratio("_current", "_base") - 1, 4).alias("crescimento_anual"))
        .orderBy(F.col("crescimento_anual").desc_nulls_last(), F.col(by).asc_nulls_last())
    )


def yoy_growth_total(sales: DataFrame, base: int = BASE_YEAR, current: int = CURRENT_YEAR) -> DataFrame:
    """One row: unrounded revenue of each year and the growth rate between them."""
    lines = without_outliers(sales).where(F.col("ano").isin(base, current))
    sums = lines.agg(*_year_sums(lines, base, current))
    return sums.select(
        F.col("_base").cast("double").alias(f"receita_{base}"),
        F.col("_current").cast("double").alias(f"receita_{current}"),
        (ratio("_current", "_base") - 1).alias("crescimento"),
    )


# ------------------------------------------------------------------ margin


def margin_by(sales: DataFrame, by: str) -> DataFrame:
    """Revenue, margin, margin rate and share of all revenue per ``by``; null is a group."""
    grouped = without_outliers(sales).groupBy(by).agg(
        money_sum("receita").alias("_receita"), money_sum("margem").alias("_margem")
    )
    grouped = _share_of_total(grouped, "_receita", "pct_receita_total", 4)
    return grouped.select(
        by,
        _money("_receita").alias("receita"),
        _money("_margem").alias("margem"),
        round_half_away(ratio("_margem", "_receita"), 4).alias("pct_margem"),
        "pct_receita_total",
    ).orderBy(F.col("receita").desc_nulls_last(), F.col(by).asc_nulls_last())


# -------------------------------------------------------------- customers


def single_order_rate(sales: DataFrame, channels: Sequence[str] = ECOMMERCE_CHANNELS) -> DataFrame:
    """Share of identified e-commerce customers with exactly one distinct order.

    0 when nobody has one order, null when there are no customers.
    """
    lines = ecommerce(without_outliers(sales), channels).where(F.col("id_cliente").isNotNull())
    per_customer = lines.groupBy("id_cliente").agg(F.count_distinct("id_venda").alias("_orders"))
    return per_customer.agg(
        round_half_away(ratio(F.count_if(F.col("_orders") == 1), F.count(F.lit(1))), 4).alias(
            "pct_pedido_unico"
        )
    )


def customer_order_counts(sales: DataFrame) -> DataFrame:
    """Orders, lines, revenue and first and last purchase per identified customer."""
    lines = without_outliers(sales).where(F.col("id_cliente").isNotNull())
    return lines.groupBy("id_cliente").agg(
        F.count_distinct("id_venda").alias("pedidos"),
        F.count(F.lit(1)).alias("linhas"),
        _money(money_sum("receita")).alias("receita"),
        F.min("data").alias("primeira_compra"),
        F.max("data").alias("ultima_compra"),
    )


def repeat_purchase_rate(sales: DataFrame, by: str = "canal", min_orders: int = 2) -> DataFrame:
    """Per group, identified customers and the share who placed at least ``min_orders`` distinct orders there.

    Counts distinct orders per (group, customer) first, a two-level aggregate,
    then counts customers per group.
    """
    lines = without_outliers(sales).where(F.col("id_cliente").isNotNull())
    per_customer = lines.groupBy(by, "id_cliente").agg(F.count_distinct("id_venda").alias("_orders"))
    return (
        per_customer.groupBy(by)
        .agg(
            F.count(F.lit(1)).alias("clientes"),
            F.count_if(F.col("_orders") >= min_orders).alias("recorrentes"),
        )
        .withColumn("pct_recorrentes", round_half_away(ratio("recorrentes", "clientes"), 4))
    )


def monthly_active_customers_approx(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct identified customers per month (HyperLogLog++, relative error ``rsd``).

    Each executor builds a fixed-size sketch per month and only the sketches
    are shuffled, so a month with billions of lines costs the same to merge.
    """
    lines = without_outliers(sales).where(F.col("id_cliente").isNotNull())
    return lines.groupBy("ano", "mes").agg(
        F.approx_count_distinct("id_cliente", rsd).cast("bigint").alias("clientes")
    )


# ---------------------------------------------------------------- delivery


def _ecommerce_with_status(sales: DataFrame, channels: Sequence[str]) -> DataFrame:
    return ecommerce(without_outliers(sales), channels).where(F.col("status_entrega").isNotNull())


def delivery_status_share(sales: DataFrame, channels: Sequence[str] = ECOMMERCE_CHANNELS) -> DataFrame:
    """E-commerce lines per delivery status and their share of all such lines (2 places)."""
    counts = _ecommerce_with_status(sales, channels).groupBy("status_entrega").agg(
        F.count(F.lit(1)).alias("pedidos")
    )
    return _share_of_total(counts, "pedidos", "pct_do_total", 2)


def delivery_status_by_state(sales: DataFrame, channels: Sequence[str] = ECOMMERCE_CHANNELS) -> DataFrame:
    """Per state, e-commerce lines in each delivery status and their share within the state."""
    counts = _ecommerce_with_status(sales, channels).groupBy("estado", "status_entrega").agg(
        F.count(F.lit(1)).alias("pedidos")
    )
    # Windowed over aggregated rows: one row per (state, status).
    state_total = F.sum("pedidos").over(Window.partitionBy("estado"))
    return counts.select(
        "estado", "status_entrega", "pedidos", round_half_away(ratio(F.col("pedidos"), state_total), 4).alias("pct_do_estado")
    )


def negative_feedback_rate(
    sales: DataFrame,
    channels: Sequence[str] = ECOMMERCE_CHANNELS,
    phrases: Iterable[str] = NEGATIVE_FEEDBACK,
) -> DataFrame:
    """Per delivery status, e-commerce lines whose feedback is a complaint phrase, and their share."""
    phrases = list(phrases)
    return (
        _ecommerce_with_status(sales, channels)
        .groupBy("status_entrega")
        .agg(
            F.count(F.lit(1)).alias("pedidos"),
            F.count_if(is_one_of("feedback_cliente", phrases)).alias("feedbacks_negativos"),
        )
        .withColumn("pct_feedback_negativo", round_half_away(ratio("feedbacks_negativos", "pedidos"), 4))
    )


def negative_feedback_by_channel(sales: DataFrame, phrases: Iterable[str] = NEGATIVE_FEEDBACK) -> DataFrame:
    """Per channel, lines with feedback, complaints among them and their share."""
    phrases = list(phrases)
    return (
        without_outliers(sales)
        .where(F.col("feedback_cliente").isNotNull())
        .groupBy("canal")
        .agg(
            F.count(F.lit(1)).alias("com_feedback"),
            F.count_if(is_one_of("feedback_cliente", phrases)).alias("negativos"),
        )
        .withColumn("pct_negativo", round_half_away(ratio("negativos", "com_feedback"), 4))
    )


# ------------------------------------------------------------ time series


def monthly_totals(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unrounded revenue per ``(*by, ano, mes)`` over lines without quantity errors."""
    return without_outliers(sales).groupBy(*by, "ano", "mes").agg(money_sum("receita").alias("_total"))


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Revenue, lines and distinct orders per calendar month."""
    return without_outliers(sales).groupBy("ano", "mes").agg(
        _money(money_sum("receita")).alias("receita"),
        F.count(F.lit(1)).alias("linhas"),
        F.count_distinct("id_venda").alias("pedidos"),
    )


def seasonal_month_means(sales: DataFrame, years: Sequence[int] = (BASE_YEAR, CURRENT_YEAR)) -> DataFrame:
    """Per calendar month, the mean of its monthly totals over ``years``; a year without lines is left out."""
    monthly = monthly_totals(sales).where(F.col("ano").isin(list(years)))
    return monthly.groupBy("mes").agg(
        F.count(F.lit(1)).cast("int").alias("anos"), F.avg(F.col("_total").cast("double")).alias("media")
    )


def _growth_factor(monthly: DataFrame, by: Sequence[str], base: int, current: int) -> DataFrame:
    yearly = monthly.where(F.col("ano").isin(base, current)).groupBy(*by).agg(
        money_sum(F.when(F.col("ano") == base, F.col("_total"))).alias("_base"),
        money_sum(F.when(F.col("ano") == current, F.col("_total"))).alias("_current"),
    )
    return yearly.select(*by, (ratio("_current", "_base") - 1).alias("_g"))


def _seasonal(monthly: DataFrame, by: Sequence[str], base: int, current: int) -> DataFrame:
    return (
        monthly.where(F.col("ano").isin(base, current))
        .groupBy(*by, "mes")
        .agg(F.avg(F.col("_total").cast("double")).alias("_media"))
    )


def revenue_forecast(
    sales: DataFrame,
    base: int = BASE_YEAR,
    current: int = CURRENT_YEAR,
    year: int = 2026,
    months: Iterable[int] = range(7, 13),
) -> DataFrame:
    """Monthly revenue history and a seasonal forecast for ``months`` of ``year``.

    growth = revenue(current) ÷ revenue(base) − 1; the forecast of month m is
    the mean of m's totals in the two years × (1 + growth), rounded to 2 places.
    The latest history month repeats its revenue as a forecast so the two
    series meet. History stays unrounded. Everything derives from one monthly
    aggregate, written once to the shared checkpoint folder, so the sales lines
    are scanned once.
    """
    monthly = materialize(monthly_totals(sales))
    growth = _growth_factor(monthly, (), base, current).select("_g").scalar()
    history = monthly.select(
        month_label("ano", "mes").alias("periodo"), F.col("_total").cast("double").alias("receita_realizada")
    )
    latest = history.select(F.max("periodo")).scalar()
    history = history.withColumn(
        "receita_projetada", F.when(F.col("periodo") == latest, F.col("receita_realizada"))
    )
    forecast = (
        _seasonal(monthly, (), base, current)
        .where(F.col("mes").isin(list(months)))
        .select(
            month_label(F.lit(year), "mes").alias("periodo"),
            F.lit(None).cast("double").alias("receita_realizada"),
            round_half_away(F.col("_media") * (F.lit(1.0) + growth), 2).alias("receita_projetada"),
        )
    )
    return history.unionByName(forecast).orderBy("periodo")


def revenue_forecast_by_state(
    sales: DataFrame,
    base: int = BASE_YEAR,
    current: int = CURRENT_YEAR,
    year: int = 2026,
    months: Iterable[int] = range(7, 13),
) -> DataFrame:
    """The seasonal forecast of :func:`revenue_forecast`, per non-null state, without history."""
    monthly = materialize(monthly_totals(sales.where(F.col("estado").isNotNull()), by=("estado",)))
    growth = _growth_factor(monthly, ("estado",), base, current)
    seasonal = _seasonal(monthly, ("estado",), base, current).where(F.col("mes").isin(list(months)))
    return seasonal.join(growth, "estado", "left").select(
        "estado",
        month_label(F.lit(year), "mes").alias("periodo"),
        round_half_away(F.col("_media") * (F.lit(1.0) + F.col("_g")), 2).alias("receita_projetada"),
    )


# ---------------------------------------------------------- data quality


def city_canonical(raw: DataFrame, aliases=CITY_ALIASES) -> DataFrame:
    """Each raw city spelling, its canonical name and how many lines carry it."""
    return raw.groupBy(F.col("cidade").alias("cidade_raw")).agg(F.count(F.lit(1)).alias("linhas")).select(
        "cidade_raw", canonicalize("cidade_raw", aliases).alias("cidade"), "linhas"
    )


def price_imputation(raw: DataFrame) -> DataFrame:
    """Per product: the mean price that fills its missing prices, and how many lines it fills."""
    grouped = raw.groupBy("produto").agg(
        F.when(F.col("produto").isNotNull(), F.avg("valor_unitario")).alias("preco_medio"),
        F.count_if(F.col("valor_unitario").isNull()).alias("linhas_sem_preco"),
    )
    return grouped.withColumn(
        "linhas_imputadas",
        F.when(F.col("preco_medio").isNotNull(), F.col("linhas_sem_preco")).otherwise(F.lit(0)).cast("bigint"),
    )


def quantity_outliers(raw: DataFrame, threshold: int = OUTLIER_QUANTITY) -> DataFrame:
    """Per channel: all lines, lines with a quantity of ``threshold`` or more, and their units."""
    is_outlier = F.col("quantidade") >= threshold
    return raw.groupBy("canal").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.count_if(is_outlier).alias("outliers"),
        F.coalesce(F.sum(F.when(is_outlier, F.col("quantidade"))), F.lit(0)).cast("bigint").alias("qtd_outliers"),
    )


def sales_month_lines(calendar: DataFrame) -> DataFrame:
    """Lines per calendar month of the parsed order time, with its earliest and latest time."""
    return calendar.where(F.col("ano").isNotNull()).groupBy("ano", "mes").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.min("data").alias("primeira_data"),
        F.max("data").alias("ultima_data"),
    )


def target_coverage_gaps(sales: DataFrame, targets: DataFrame) -> DataFrame:
    """State-months with sales but no target (``sem_meta``) or a target but no sales (``sem_vendas``).

    Both sides are tagged and grouped together in one aggregation, instead of
    a full outer join of two distinct sets.
    """
    keys = ["estado", "ano", "mes"]
    sales_side = (
        without_outliers(sales).where(F.col("estado").isNotNull())
        .select(*keys, F.lit(1).alias("_s"), F.lit(0).alias("_t"))
    )
    target_side = targets.select(*keys, F.lit(0).alias("_s"), F.lit(1).alias("_t"))
    sides = sales_side.unionByName(target_side).groupBy(*keys).agg(
        F.max("_s").alias("_s"), F.max("_t").alias("_t")
    )
    return sides.where(F.col("_s") != F.col("_t")).select(
        *keys, F.when(F.col("_s") == 1, "sem_meta").otherwise("sem_vendas").alias("lado")
    )
