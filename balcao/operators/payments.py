"""Checks and rules for daily payment files.

A file is checked as a whole first: a file without lines or without one of the
required columns is rejected alone. Every line of the other files is then
annotated with each rule it breaks; nothing is dropped. The rules, in the order
a line collects their reasons: invalid payment date, payment date after the
run date, invalid amount, negative amount, repeated payment in the same file,
taxpayer id without eleven digits.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balcao.functions.dates import parse_strict_timestamp, path_date
from balcao.functions.text import digit_count
from balcao.operators.joins import DEFAULT_MAX_BROADCAST_ROWS, checked_broadcast

# Columns every payment file must carry, in the order a report lists the missing ones.
REQUIRED_COLUMNS = ("cpf_cliente", "id_contrato", "data_pagamento", "data_vencimento", "valor_pago")

# Each rule's flag column and the reason text it appends, in the order reasons are appended.
RULE_REASONS = (
    ("invalid_date", "data_pagamento ausente ou invalida"),
    ("future_date", "data_pagamento no futuro"),
    ("invalid_amount", "valor_pago ausente ou invalido"),
    ("negative_amount", "valor_pago negativo"),
    ("duplicate", "pagamento duplicado"),
    ("odd_cpf", "cpf com formato estranho"),
)

# Text that follows every reason, the last one included.
REASON_SEPARATOR = "| "

# Status of a line with and without reasons.
STATUS_PENDING = "pendente"
STATUS_VALID = "valido"

# An amount is an optional sign, digits and an optional dot followed by digits.
AMOUNT_SHAPE = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

CPF_DIGITS = 11

# Business columns loaded into the collections table.
PAYMENT_COLUMNS = ("cpf_cliente", "id_contrato", "data_pagamento", "data_vencimento", "valor_pago")


# ------------------------------------------------------------ file checks


class PaymentFileError(ValueError):
    """A payment file that cannot be validated line by line."""


def require_rows(df: DataFrame, name: str) -> None:
    """Fail when the file ``name`` has no data lines."""
    if df.isEmpty():
        raise PaymentFileError(f"payment file {name} is empty")


def require_columns(df: DataFrame, name: str, required: Iterable[str] = REQUIRED_COLUMNS) -> None:
    """Fail naming the required columns that ``df`` lacks; extra columns are allowed."""
    missing = [c for c in required if c not in set(df.columns)]
    if missing:
        raise PaymentFileError(f"payment file {name} lacks columns {missing}")


def file_check(files: DataFrame, rows: DataFrame, required: Iterable[str] = REQUIRED_COLUMNS) -> DataFrame:
    """One verdict per received file: ``empty``, ``missing_columns`` or ``ok``.

    ``n_lines`` counts the file's lines (an aggregate per file, combined on each
    executor before the shuffle); ``missing_columns`` lists the required names
    absent from the header, in the required order.
    """
    required = list(required)
    counts = rows.groupBy("arquivo").agg(F.count(F.lit(1)).alias("n_lines"))
    expected = F.array(*[F.lit(c) for c in required])
    missing = F.filter(expected, lambda c: ~F.coalesce(F.array_contains("colunas", c), F.lit(False)))
    checked = files.join(counts, "arquivo", "left").select(
        "arquivo",
        path_date("arquivo").alias("run_date"),
        F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
        missing.alias("missing_columns"),
    )
    verdict = (
        F.when(F.col("n_lines") == 0, "empty")
        .when(F.size("missing_columns") > 0, "missing_columns")
        .otherwise("ok")
    )
    return checked.withColumn("verdict", verdict)


# ----------------------------------------------------------------- parsing


def parse_payment_date(col: Column | str) -> Column:
    """``YYYY-MM-DD`` or ``YYYY-MM-DD HH:MM:SS`` naming a real instant, else null."""
    return parse_strict_timestamp(col)


def parse_amount(col: Column | str) -> Column:
    """A plain decimal number with a dot, else null (``NaN``, commas, currency text, empty)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(AMOUNT_SHAPE), c.try_cast("double"))


# ------------------------------------------------------------------- rules


def rule_invalid_date(paid_at: Column | str) -> Column:
    """The payment date did not parse (missing, impossible, wrong shape)."""
    c = F.col(paid_at) if isinstance(paid_at, str) else paid_at
    return c.isNull()


def rule_future_date(paid_at: Column | str, run_date: Column | str) -> Column:
    """The payment's calendar day is after the run date."""
    c = F.col(paid_at) if isinstance(paid_at, str) else paid_at
    r = F.col(run_date) if isinstance(run_date, str) else run_date
    return F.coalesce(F.to_date(c) > r, F.lit(False))


def rule_invalid_number(amount: Column | str) -> Column:
    """The amount did not parse."""
    c = F.col(amount) if isinstance(amount, str) else amount
    return c.isNull()


def rule_negative(amount: Column | str) -> Column:
    """The amount is below zero; zero is allowed."""
    c = F.col(amount) if isinstance(amount, str) else amount
    return F.coalesce(c < 0, F.lit(False))


def rule_digit_count(col: Column | str, n: int = CPF_DIGITS) -> Column:
    """The taxpayer id is missing or does not hold exactly ``n`` digits 0-9 (punctuation is ignored)."""
    return F.coalesce(digit_count(col) != n, F.lit(True))


def _null_safe_key(col: str, fill: Column) -> dict[str, Column]:
    """Two never-null columns that together compare like ``col`` with null equal to null."""
    return {f"_k_{col}": F.coalesce(F.col(col), fill), f"_n_{col}": F.col(col).isNull()}


def mark_repeats(lines: DataFrame, keys: dict[str, Column], order: str = "linha", within: str = "arquivo", max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Add ``_first_<order>``: the smallest ``order`` among lines of the same ``within`` group sharing ``keys``.

    ``keys`` maps each key column to a never-null stand-in for null. Only keys
    with more than one line are joined back to the lines. They are usually few,
    and then broadcast after their count is checked; otherwise adaptive
    execution can split the join partition of a key that holds a large part of
    a file, as the kept keys bring no partitioning of their own.
    """
    key_cols: dict[str, Column] = {}
    for col, fill in keys.items():
        key_cols.update(_null_safe_key(col, fill))
    keyed = lines.withColumns(key_cols)
    group = [within, *key_cols]
    first = f"_first_{order}"
    counted = keyed.groupBy(*group).agg(F.min(order).alias(first), F.count(F.lit(1)).alias("_lines"))
    repeated, _ = checked_broadcast(counted.where("_lines > 1").drop("_lines"), max_rows)
    return keyed.join(repeated, group, "left").withColumn(first, F.coalesce(first, order)).drop(*key_cols)


def rule_flags(lines: DataFrame, run_date: str = "run_date") -> DataFrame:
    """Evaluate the six rules on every line; each line needs ``arquivo``, ``linha`` and its run date.

    Adds ``_paid_at`` and ``_amount`` (the parsed values), ``_first_linha`` and
    one boolean per rule. A line is a repeat when an earlier line of the same
    file has the same raw taxpayer id, raw contract and parsed date, null equal
    to null.
    """
    parsed = lines.withColumns(
        {
            "_paid_at": parse_payment_date("data_pagamento"),
            "_amount": parse_amount("valor_pago"),
        }
    )
    keyed = mark_repeats(
        parsed,
        {
            "cpf_cliente": F.lit(""),
            "id_contrato": F.lit(""),
            "_paid_at": F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
        },
    )
    return keyed.withColumns(
        {
            "invalid_date": rule_invalid_date("_paid_at"),
            "future_date": rule_future_date("_paid_at", run_date),
            "invalid_amount": rule_invalid_number("_amount"),
            "negative_amount": rule_negative("_amount"),
            "duplicate": F.col("linha") > F.col("_first_linha"),
            "odd_cpf": rule_digit_count("cpf_cliente"),
        }
    )


def apply_rules(flags: list[tuple[Column, str]]) -> Column:
    """The reasons of every true flag, in order, each followed by ``| ``; ``""`` when none is true."""
    return F.concat_ws("", *[F.when(flag, F.lit(reason + REASON_SEPARATOR)) for flag, reason in flags])


def annotate(flagged: DataFrame) -> DataFrame:
    """Collect the reasons of every rule a line breaks, each followed by ``| ``, and its status.

    Returns the line with ``data_pagamento`` and ``valor_pago`` replaced by their
    parsed values, plus ``motivo_validacao`` and ``status_validacao``.
    """
    motive = apply_rules([(F.col(flag), reason) for flag, reason in RULE_REASONS])
    return flagged.withColumns(
        {
            "data_pagamento": F.col("_paid_at"),
            "valor_pago": F.col("_amount"),
            "motivo_validacao": motive,
        }
    ).withColumn(
        "status_validacao",
        F.when(F.col("motivo_validacao") != "", STATUS_PENDING).otherwise(STATUS_VALID),
    )


def validation_summary(annotated: DataFrame, by: Iterable[str] = ("arquivo", "run_date")) -> DataFrame:
    """Valid, pending and total lines per group; valid + pending = total."""
    return annotated.groupBy(*by).agg(
        F.count_if(F.col("status_validacao") == STATUS_VALID).alias("validos"),
        F.count_if(F.col("status_validacao") == STATUS_PENDING).alias("pendentes"),
        F.count(F.lit(1)).alias("total"),
    )


def rule_hits(flagged: DataFrame) -> DataFrame:
    """Lines marked by each rule per file, all six reasons present even at zero.

    One aggregation counts the six flags side by side; ``unpivot`` turns the
    six counts into rows.
    """
    counts = flagged.groupBy("arquivo").agg(
        *[F.count_if(F.col(flag)).alias(reason) for flag, reason in RULE_REASONS]
    )
    return counts.unpivot(
        "arquivo", [reason for _, reason in RULE_REASONS], "motivo", "linhas"
    )


def duplicate_lines(flagged: DataFrame) -> DataFrame:
    """Each repeated line with the first line of its file that shares its key."""
    return flagged.where("duplicate").select("arquivo", "linha", F.col("_first_linha").alias("first_linha"))


def resent_payments(valid: DataFrame, files: DataFrame) -> DataFrame:
    """Each of the ``valid`` lines whose payment also stands in an earlier file, with its line in the earliest.

    Payments are the same if taxpayer id, contract and payment date are; amounts
    may differ. Files are ordered by arrival, then by path.
    """
    sent = F.struct("recebido_em", "arquivo", "linha", "valor_pago")
    lines = valid.join(files.select("arquivo", "recebido_em"), "arquivo").withColumn("sent", sent)
    # Valid lines always have a taxpayer id and a date.
    marked = mark_repeats(lines, {"id_contrato": F.lit(""), "data_pagamento": F.lit("1970-01-01").cast("timestamp_ntz")}, order="sent", within="cpf_cliente")
    first = {f"first_{c}": F.col(f"_first_sent.{c}") for c in ("arquivo", "linha", "valor_pago")}
    return marked.withColumns(first).where("arquivo <> first_arquivo").select("run_date", "arquivo", "linha", "valor_pago", *first)


def flag_columns(flagged: DataFrame) -> DataFrame:
    """The line key, its run date and the six rule flags."""
    return flagged.select("arquivo", "linha", "run_date", *[flag for flag, _ in RULE_REASONS])


# ------------------------------------------------------------------- route


def iso_weekday(col: Column | str) -> Column:
    """ISO day number, 1 Monday to 7 Sunday."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.weekday(c) + 1).cast("int")


def route(col: Column | str) -> Column:
    """``load`` for a Monday-to-Friday run date, ``archive`` for Saturday and Sunday, null without a date.

    Holidays are not considered.
    """
    day = iso_weekday(col)
    return F.when(day <= 5, "load").when(day >= 6, "archive")


# Lateness bands of a payment against its due date, as (label, most days late); the last is open.
LATENESS_BANDS = (("em_dia", 0), ("1_a_7_dias", 7), ("8_a_30_dias", 30), ("mais_de_30_dias", None))


def lateness(annotated: DataFrame, bands=LATENESS_BANDS) -> DataFrame:
    """Days between the due date and the payment date, and its band.

    The due date is parsed like the payment date; a line whose due date does
    not parse is banded ``sem_vencimento``.
    """
    due = F.to_date(parse_strict_timestamp("data_vencimento"))
    days = F.datediff(F.to_date("data_pagamento"), due)
    band = F.when(due.isNull() | days.isNull(), F.lit("sem_vencimento"))
    for label, most in bands:
        band = band.when(days <= most, F.lit(label)) if most is not None else band.otherwise(F.lit(label))
    return annotated.withColumns({"dias_atraso": days, "faixa_atraso": band})


def payment_records(annotated: DataFrame, only_valid: bool = False, keep: Iterable[str] = ()) -> DataFrame:
    """The five business columns of every line (or only valid ones), verdict dropped."""
    df = annotated.where(F.col("status_validacao") == STATUS_VALID) if only_valid else annotated
    return df.select(*keep, *PAYMENT_COLUMNS)
