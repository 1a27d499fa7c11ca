"""DuckDB SQL versions of the formulas, implemented independently to cross-check the Spark ones."""

RESULT_TYPES = (1, 2, 3, 4, 7, 8, 9)
COUNT_COLUMNS = "t1, t2, t3, t4, t7, t8, t9"


def half_even_quotient(dividend: str, divisor: str) -> str:
    """Return SQL for integer division with half-even rounding. Division by zero yields null."""
    numerator = f"abs({dividend})::HUGEINT"
    denominator = f"nullif(abs({divisor}), 0)::HUGEINT"
    quotient = f"({numerator} // {denominator})"
    twice_remainder = f"2 * ({numerator} % {denominator})"
    round_up = f"{twice_remainder} > {denominator} OR ({twice_remainder} = {denominator} AND {quotient} % 2 = 1)"
    return f"(sign({dividend}) * sign({divisor}) * ({quotient} + ({round_up})::INT))"


def adjustment(lost: str, retained: str) -> str:
    thousandths = f"(1000 + {half_even_quotient(f'1000 * {lost}', retained)})::BIGINT"
    return f"(if({lost} > 0 AND {retained} > 0, {thousandths}, 1000) * 0.001)::DECIMAL(22, 3)"


def nullify_overflow(query: str) -> str:
    """Wrap a query so that adjustments that overflow the storage type become null."""
    casts = (f"try_cast(adj{code} AS DECIMAL(7, 3)) AS adj{code}" for code in (8, 3, 4))
    return f"SELECT * REPLACE ({', '.join(casts)}) FROM ({query})"


def factor(catch: str, sample: str, awareness: str = "awareness_qty") -> str:
    product = " * ".join(
        f"({name} * 1000)::HUGEINT" for name in ("adj8", "adj3", "adj4")
    )
    voluntary_returns = (
        f"({catch}::HUGEINT - {sample}) * (coalesce({awareness}, 0) * 1000)::HUGEINT"
    )
    hundredths = half_even_quotient(
        f"{product} * {catch}",
        f"10000 * (1000 * {sample}::HUGEINT + {voluntary_returns})",
    )
    return f"(if({hundredths} >= -999999, least({hundredths}, 999900), NULL)::BIGINT * 0.01)::DECIMAL(6, 2)"


def sum_by_type(amount: str, prefix: str = "t") -> str:
    """Return SQL aggregates that sum ``amount`` for each counted result type."""
    return ", ".join(
        f"coalesce(sum({amount}) FILTER (result_type_code = {code}), 0)::BIGINT AS {prefix}{code}"
        for code in RESULT_TYPES
    )


def max_adjustment_sql(
    table: str, key_col: str, unit_id: str, code: int, null_as: str = "NULL"
) -> str:
    """Return a subquery for a unit's maximum stored adjustment of the given result type."""
    return f"""coalesce((
        SELECT max(coalesce(a.adjustment_qty, {null_as})) FROM {table} a
        WHERE a.{key_col} = {unit_id} AND a.result_type_code = {code}), {null_as})::DECIMAL(7, 3)"""


def max_adjustment_columns_sql(
    table: str, key_col: str, unit_id: str, prefix: str = "", null_as: str = "NULL"
) -> str:
    return ", ".join(
        f"{max_adjustment_sql(table, key_col, unit_id, code, null_as)} AS {prefix}adj{code}"
        for code in (8, 3, 4)
    )


ADJUSTMENTS = f"""
    {adjustment("t8", "t1 + t2 + t3 + t4 + t7 + t9")} AS adj8,
    {adjustment("t3", "t1 + t4 + t7 + t9")} AS adj3,
    {adjustment("t4", "t1 + t7 + t9")} AS adj4"""

CLASSIFIED_FISH = """(
    SELECT f.*, CASE WHEN m.code[1] = '5' THEN 1 WHEN m.code[1] = '0' THEN 2
                     WHEN m.code[1] = '9' THEN 3 WHEN m.code = 'UNDT' THEN 4 END AS status
    FROM recovery_fish f LEFT JOIN mark_lut m ON m.id = f.external_mark_id)"""

CLIP_STATUS_COUNTS = """
    count(*) FILTER (status = 1) AS clipped, count(*) FILTER (status = 2) AS not_clipped,
    count(*) FILTER (status = 3) AS clip_unknown, count(*) FILTER (status = 4) AS undeterminable"""

ENTRY_DATE = "make_timestamp(epoch_us(create_datetime))::DATE"
