"""Column expressions shared by the operators."""

from creditlens.functions.arithmetic import clip, nan_to_null, rule, safe_divide

__all__ = ["clip", "nan_to_null", "rule", "safe_divide"]
