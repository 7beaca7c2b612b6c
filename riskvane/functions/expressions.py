"""Expressions built as SQL strings, so that operators and published views share one definition."""

MILLION = 1_000_000
MID_LIMB_BASE = 2**24
HIGH_LIMB_BASE = 2**56
SUM_PARTS = ("sum_slabs", "sum_blocks", "sum_units", "sum_millionths")


def quote_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def normalize_key(key: str) -> str:
    """Uppercase the key and trim surrounding spaces; tabs and non-breaking spaces are preserved.

    The letter i is replaced first because a JVM with a Turkish locale would uppercase it to a dotted I.
    Nulls are handled explicitly so that a downstream join's null filter is pushed down to the scan
    on the stored key, instead of normalizing every key a second time.
    """
    return (
        f"if({key} IS NULL, NULL, coalesce(upper(replace(trim({key}), 'i', 'I')), ''))"
    )


def is_finite(value: str) -> str:
    """Check that a value is finite. Spark orders NaN above infinity, so NaN also fails the check."""
    return f"abs({value}) < double('inf')"


def pct_change(current: str, base: str, *, fail_on_zero: bool = False) -> str:
    """Compute percent change from the signed `base`. A null or zero base gives null; zero raises if `fail_on_zero`."""
    if fail_on_zero:
        divisor = f"if({base} = 0, raise_error('percent change against a base of zero'), {base})"
        return f"({current} - {base}) / {divisor} * 100"
    return f"try_divide({current} - {base}, {base}) * 100"


def lag_rows(column: str, offset: int) -> str:
    """Lag a column by `offset` observed months within each series; missing months are not counted."""
    return f"lag({column}, {offset}) OVER (PARTITION BY indicator_id ORDER BY month)"


def over_month_range(
    aggregate: str, start_offset: int, end_offset: int, key: str = "indicator_id"
) -> str:
    """Apply an aggregate per series over a range frame, with offsets in calendar months from the current row."""
    frame = f"RANGE BETWEEN INTERVAL {start_offset} MONTHS FOLLOWING AND INTERVAL {end_offset} MONTHS FOLLOWING"
    return f"{aggregate} OVER (PARTITION BY {key} ORDER BY month {frame})"


def _remainder(value: str, modulus: int) -> str:
    """Return the exact remainder, with the sign of the value. Most values are small and skip the division."""
    return f"if(abs({value}) < {modulus}, {value}, {value} % {modulus})"


def exact_sum_terms(value: str) -> tuple[str, str, str, str]:
    """Split a finite value into fixed-point limbs: high, mid, units and millionths.

    The value is rounded half away from zero to six decimals. A floating-point sum depends on row order,
    and its last bit decides whether a flat series counts as rising. These integer limbs sum exactly while
    the absolute values total less than 6e32, and much faster than wide decimals. Beyond that, the sum is
    no more deterministic than a sum of doubles.
    """
    high_limb = f"(({value} - {_remainder(value, HIGH_LIMB_BASE)}) / {HIGH_LIMB_BASE})"
    mid_limb = f"bigint({_remainder(value, HIGH_LIMB_BASE)} / {MID_LIMB_BASE})"
    millionths = (
        f"bigint({_remainder(value, MID_LIMB_BASE)} * {MILLION} + signum({value}) / 2)"
    )
    return (
        high_limb,
        mid_limb,
        f"{millionths} div {MILLION}",
        f"{millionths} % {MILLION}",
    )


def exact_total(high_limb: str, mid_limb: str, units: str, millionths: str) -> str:
    """Combine the summed limbs from `exact_sum_terms` into a double."""
    integer_part = f"(({high_limb} * {HIGH_LIMB_BASE // MID_LIMB_BASE} + {mid_limb}) * {MID_LIMB_BASE} + ({units} + {millionths} div {MILLION}))"
    fractional_part = f"({millionths} % {MILLION})"
    # Small totals are rounded only once, by a single division of the exact count of millionths.
    return (
        f"if(abs({integer_part}) < 9e9, ({integer_part} * {MILLION} + {fractional_part}) / {MILLION}, "
        f"{integer_part} + {fractional_part} / {MILLION})"
    )


def exact_mean(value: str) -> str:
    """Aggregate finite values to a mean that is independent of row order and partitioning."""
    sums = [f"sum({term})" for term in exact_sum_terms(value)]
    return f"{exact_total(*sums)} / count(*)"
