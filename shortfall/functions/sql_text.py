"""Building blocks for SQL expressions."""


def double_sql(value: float) -> str:
    """Build a SQL double literal with no loss of precision."""
    return f"double('{float(value)!r}')"


def text_sql(value: str) -> str:
    """Build a SQL string literal, hex-encoded to prevent SQL injection regardless of parser settings."""
    return f"string(X'{value.encode().hex()}')"


def matches_sql(value: str, pattern: str) -> str:
    """Build a SQL predicate that checks whether ``value`` contains a regex match."""
    return f"{value} RLIKE {text_sql(pattern)}"


def let_sql(value: str, name: str, expression: str) -> str:
    """Bind ``name`` to an expensive ``value`` within ``expression`` so that it is evaluated only once."""
    return f"transform(array({value}), {name} -> {expression})[0]"
