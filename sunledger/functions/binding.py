"""Local names inside a SQL expression."""


def let(result: str, **values: str) -> str:
    """SQL for `result`, with each of `values` computed once, in order, and known by its name.

    A column that is used inside a lambda can be inlined there and computed again for each element.
    """
    for name, value in reversed(values.items()):
        result = f"transform(array({value}), {name} -> {result})[0]"
    return result
