"""Column expressions used inside the Spark jobs (all JVM-side, no Python UDFs)."""

from melodex.functions.columns import (
    dataset_name,
    fixed_width_field,
    keyed_below,
    keyed_uniform,
    map_type_word,
    normalize_key,
    safe_ratio,
    split_exact,
    strip_enclosing_quotes,
)

__all__ = [
    "dataset_name",
    "fixed_width_field",
    "keyed_below",
    "keyed_uniform",
    "map_type_word",
    "normalize_key",
    "safe_ratio",
    "split_exact",
    "strip_enclosing_quotes",
]
