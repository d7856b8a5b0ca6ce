"""Column expressions shared by the payroll jobs (all JVM built-ins)."""

from paygrid.functions.columns import (
    blank_as_null,
    cents,
    full_name,
    is_blank,
    money_lit,
    month_window,
    period_month_end,
    to_second,
    ts_lit,
)
