"""Patterns in sales lines: returning customers, products bought together, label spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from balcao.functions.numeric import money_sum, ratio, round_half_away
from balcao.functions.text import plain_letters
from balcao.operators.joins import materialize

# Columns whose values are labels that exact filters compare.
LABEL_COLUMNS = ("estado", "cidade", "canal", "categoria_produto", "status_entrega")


def customer_cohorts(lines: DataFrame) -> DataFrame:
    """Customers of each first-purchase month who buy again in each later month.

    A customer's months are gathered in one aggregate; there are no more of
    them than months in the calendar, however many lines the customer has.
    """
    known = lines.where("flag_outlier_qtd = 0 and id_cliente is not null")
    months = known.withColumn("_month", F.trunc("data", "month")).groupBy("id_cliente").agg(
        F.min("_month").alias("coorte"), F.explode(F.collect_set("_month")).alias("_month")
    )
    since = lambda c: F.year(c) * 12 + F.month(c)
    counts = months.groupBy("coorte", (since("_month") - since("coorte")).cast("int").alias("meses")).agg(F.count("*").alias("clientes"))
    size = F.max(F.when(F.col("meses") == 0, F.col("clientes"))).over(Window.partitionBy("coorte"))
    return counts.withColumn("tamanho", size).withColumn("retencao", round_half_away(ratio("clientes", "tamanho"), 4))


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Every pair of products that share an order, and how much more often than by chance they do.

    Orders with the same products are counted together first, so pairs are
    formed once for each basket and not for each order.
    """
    sold = lines.where("flag_outlier_qtd = 0 and produto is not null and id_venda is not null")
    orders = sold.groupBy("id_venda").agg(F.array_sort(F.collect_set("produto")).alias("produtos"))
    baskets = materialize(orders.groupBy("produtos").agg(F.count("*").alias("pedidos")))
    total = float(baskets.agg(F.sum("pedidos")).first()[0] or 0)

    # One row for each product with those after it, then one for each pair: a large basket's pairs never meet in one row.
    firsts = baskets.select("pedidos", "produtos", F.posexplode("produtos").alias("i", "produto_a"))
    later = F.slice("produtos", F.col("i") + 2, F.size("produtos"))
    together = firsts.select("pedidos", "produto_a", F.explode(later).alias("produto_b")).groupBy("produto_a", "produto_b").agg(F.sum("pedidos").alias("pedidos_juntos"))
    each = materialize(baskets.select("pedidos", F.explode("produtos").alias("produto")).groupBy("produto").agg(F.sum("pedidos").alias("n")))
    named = lambda side: each.select(F.col("produto").alias(f"produto_{side}"), F.col("n").alias(f"pedidos_{side}"))
    lift = F.col("pedidos_juntos") * F.lit(total) / (F.col("pedidos_a").cast("double") * F.col("pedidos_b"))
    joined = together.join(named("a"), "produto_a").join(named("b"), "produto_b")
    return joined.select("produto_a", "produto_b", "pedidos_juntos", "pedidos_a", "pedidos_b", lift.alias("lift"))


def growth_drivers(lines: DataFrame, before: int, after: int) -> DataFrame:
    """Each category's change in revenue between two years, split into volume, price and assortment.

    More units at the old price are volume, the new price's difference on the
    new units is price. A product without units in one of the years has no price
    to compare, so its whole change is assortment. Null categories and products
    are values like any other. The lines are summed per product first.
    """
    in_year = lambda value, year: F.coalesce(money_sum(F.when(F.col("ano") == year, F.col(value))), F.lit(0)).cast("double")
    products = lines.where(F.col("ano").isin(before, after) & (F.col("flag_outlier_qtd") == 0) & F.col("receita").isNotNull()).groupBy("categoria_produto", "produto").agg(
        in_year("quantidade", before).alias("u0"), in_year("quantidade", after).alias("u1"), in_year("receita", before).alias("r0"), in_year("receita", after).alias("r1")
    )
    both = (F.col("u0") != 0) & (F.col("u1") != 0)
    volume = F.when(both, (F.col("u1") - F.col("u0")) * ratio("r0", "u0")).otherwise(0.0)
    price = F.when(both, F.col("r1") - ratio("r0", "u0") * F.col("u1")).otherwise(0.0)
    assortment = F.when(both, 0.0).otherwise(F.col("r1") - F.col("r0"))
    total = lambda value, name: round_half_away(F.sum(value), 2).alias(name)
    return products.groupBy("categoria_produto").agg(
        total("r0", f"receita_{before}"),
        total("r1", f"receita_{after}"),
        total(volume, "efeito_volume"),
        total(price, "efeito_preco"),
        total(assortment, "efeito_sortimento"),
    )


def label_variants(lines: DataFrame, columns: tuple[str, ...] = LABEL_COLUMNS) -> DataFrame:
    """Spellings of a label that differ from its main one in case, accents or outer spaces, with their sales.

    The main spelling is the one with most lines. Lines are counted by all
    columns at once before the columns are taken apart.
    """
    revenue = money_sum(F.when(F.col("flag_outlier_qtd") == 0, F.col("receita")))
    counted = lines.groupBy(*columns).agg(F.count("*").alias("linhas"), revenue.alias("receita"))
    values = counted.unpivot(["linhas", "receita"], list(columns), "coluna", "valor").where("valor is not null")
    values = values.groupBy("coluna", "valor").agg(F.sum("linhas").alias("linhas"), F.sum("receita").alias("receita"))
    label = plain_letters(F.btrim("valor", F.lit(" \t\r\n")))
    by_lines = Window.partitionBy("coluna", "_label").orderBy(F.desc("linhas"), "valor")
    main = values.withColumn("_label", label).withColumn("valor_principal", F.first("valor").over(by_lines))
    return main.where("valor <> valor_principal").select("coluna", "valor", "valor_principal", "linhas", round_half_away("receita", 2).alias("receita"))
