"""SQL expression helpers for array columns."""


def let(name: str, value: str, body: str) -> str:
    """Evaluate `body` with `name` bound to `value`, computing `value` only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_scan(values: str, combine: str = "{} + {}") -> str:
    """Compute the inclusive prefix scan of an array using an associative `combine` operation.

    Uses log n passes, doubling the offset each time, because appending to an accumulator would
    copy it n times.
    """
    combine_expr = combine.format(
        "scan_totals[scan_at - shiftleft(1, scan_pass)]", "scan_total"
    )
    pass_expr = (
        "transform(scan_totals, (scan_total, scan_at) ->"
        f" if(scan_at < shiftleft(1, scan_pass), scan_total, {combine_expr}))"
    )
    passes = "sequence(0, int(log2(greatest(size(scan_input), 1))))"
    scan_expr = (
        f"aggregate({passes}, scan_input, (scan_totals, scan_pass) -> {pass_expr})"
    )
    return let("scan_input", values, scan_expr)
