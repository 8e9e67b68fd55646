"""Codegen workaround for projections with many large expressions."""


def isolate_codegen(expression: str) -> str:
    """Wrap an expression so that Spark generates a separate method for it.

    Spark inlines a whole projection into one method, and the JVM optimises long methods poorly or
    not at all: just four parsed columns halve throughput. Subexpression elimination evaluates a
    repeated expression once, in its own method, and `greatest(x, x)` is equivalent to `x`.
    """
    return f"greatest({expression}, {expression})"
