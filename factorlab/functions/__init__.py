"""Column expressions over factor vectors; all run inside the JVM with whole-stage codegen."""

from factorlab.functions.vectors import (
    dot,
    half,
    half_vec,
    seeded_uniform,
    to_double_vec,
    vec_all_finite,
    vec_has_inf,
    vec_has_nan,
    vec_zeros,
)

__all__ = [
    "dot",
    "half",
    "half_vec",
    "seeded_uniform",
    "to_double_vec",
    "vec_all_finite",
    "vec_has_inf",
    "vec_has_nan",
    "vec_zeros",
]
