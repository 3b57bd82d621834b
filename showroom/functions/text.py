"""Native string, JSON and chat-message builders.

These render prompts and parse model payloads with Spark expressions, so that
the work stays in the JVM and only the model call itself crosses into Python.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Labels of the nine car features in the spec text, in output order, with the
# silver column each one reads.
SPEC_FIELDS: tuple[tuple[str, str], ...] = (
    ("Price", "car_MSRP"),
    ("Car Type", "car_type"),
    ("Color", "car_color"),
    ("Number of Seats", "car_seats"),
    ("Fuel Type", "car_fuel_type"),
    ("Miles-per-gallon", "car_MPG"),
    ("Drive Train Type", "car_drive_train_type"),
    ("Towing Capacity", "car_towing_capacity"),
    ("Reviews", "car_review"),
)

# Instruction in front of the specs when a model is asked to describe a car.
DESCRIPTION_TEMPLATE = (
    "Describe the strengths of this car and the buyers who would love it.\n\n"
    "Specifications: {specs}"
)
DESCRIPTION_SYSTEM = "You describe cars for a dealer."

# Prompt that asks a model to pick a car for a buyer from retrieved rows.
RECOMMENDATION_TEMPLATE = (
    "Car descriptions:\n{context}\n\nBuyer preferences: {preference}\n\n"
    "Name the best car for this buyer and say why."
)
RECOMMENDATION_SYSTEM = "You recommend cars to buyers."

# Prompt of the chat assistant that answers from retrieved inventory rows.
GROUNDED_SYSTEM = "You help buyers find a car from the current inventory."
GROUNDED_TEMPLATE = "Car descriptions:\n{context}\n\nQuestion: {question}"

MESSAGE = T.StructType([
    T.StructField("role", T.StringType(), True),
    T.StructField("content", T.StringType(), True),
])
MESSAGES = T.ArrayType(MESSAGE)


def as_text(c: Column) -> Column:
    """A value as Python would print it: null becomes 'None', decimals keep their scale."""
    return F.coalesce(c.cast("string"), F.lit("None"))


def labelled_text(fields: Sequence[tuple[str, Column | str]], sep: str = ", ") -> Column:
    """``Label: value`` pairs joined by ``sep``; never null."""
    parts = []
    for i, (label, c) in enumerate(fields):
        c = F.col(c) if isinstance(c, str) else c
        prefix = ("" if i == 0 else sep) + f"{label}: "
        parts += [F.lit(prefix), as_text(c)]
    return F.concat(*parts)


def spec_text(price: str = "car_MSRP") -> Column:
    """The nine-feature spec text of a silver row (the car's name is not part of it)."""
    fields = [(label, F.col(price) if column == "car_MSRP" else F.col(column))
              for label, column in SPEC_FIELDS]
    return labelled_text(fields)


def template_fields(template: str) -> list[str]:
    """Placeholder names of a ``str.format`` template, in order of appearance."""
    return [name for _, name, _, _ in string.Formatter().parse(template) if name]


def render(template: str, **values: Column | str) -> Column:
    """Fill each ``{name}`` placeholder once with a column, literally.

    Text inside values that looks like a placeholder is not expanded again.
    Missing values print as 'None'.  Unknown or missing arguments raise.
    """
    names = template_fields(template)
    missing = sorted(set(names) - set(values))
    if missing:
        raise ValueError(f"template needs values for {missing}")
    extra = sorted(set(values) - set(names))
    if extra:
        raise ValueError(f"template has no placeholder for {extra}")
    parts: list[Column] = []
    for literal, name, spec, conv in string.Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if name:
            if spec or conv:
                raise ValueError("format specs are not supported")
            v = values[name]
            parts.append(as_text(F.col(v) if isinstance(v, str) else v))
    return F.concat(*parts) if parts else F.lit("")


def message(role: str, content: Column) -> Column:
    return F.struct(F.lit(role).alias("role"), content.cast("string").alias("content"))


def chat_messages(system: str, user: Column, history: Column | None = None) -> Column:
    """System message, then the optional history, then the user message."""
    head = F.array(message("system", F.lit(system)))
    tail = F.array(message("user", user))
    if history is None:
        return F.concat(head, tail)
    return F.concat(head, F.coalesce(history, F.array().cast(MESSAGES)), tail)


def append_text(specs: Column, generated: Column) -> Column:
    """Spec text, a blank line, then generated text, so that search sees both."""
    return F.concat(specs, F.lit("\n\n"), as_text(generated))


_CHAT_REPLY = T.StructType([
    T.StructField("choices", T.ArrayType(T.StructType([
        T.StructField("message", T.StructType([T.StructField("content", T.StringType())])),
        T.StructField("finish_reason", T.StringType()),
    ]))),
])

_EMBED_REPLY = T.StructType([
    T.StructField("data", T.ArrayType(T.StructType([
        T.StructField("embedding", T.ArrayType(T.FloatType())),
    ]))),
])


def _json_object(response: Column, schema: T.StructType) -> Column:
    """A body that is exactly one valid JSON object, else null.

    The parser stops after the first value of a text.  Read as the only element of
    an array, a body with anything behind its last brace is no longer valid.
    """
    parsed = F.from_json(F.concat(F.lit("["), response, F.lit("]")), T.ArrayType(schema), {"allowSingleQuotes": "false"})
    return F.when(F.size(parsed) == 1, F.try_element_at(parsed, F.lit(1)))


def _first_choice(response: Column) -> Column:
    return F.try_element_at(_json_object(response, _CHAT_REPLY)["choices"], F.lit(1))


def completion_text(response: Column) -> Column:
    """Content of the first choice of a chat reply; null for a missing or malformed body."""
    return _first_choice(response)["message"]["content"]


def finish_reason(response: Column) -> Column:
    return _first_choice(response)["finish_reason"]


def embedding_vector(response: Column) -> Column:
    """First item's embedding of an embedding reply; null for a missing or malformed body."""
    return F.try_element_at(_json_object(response, _EMBED_REPLY)["data"], F.lit(1))["embedding"]


def embedding_request(text: Column) -> Column:
    """JSON body ``{"input": text}`` for an embedding endpoint; null text stays a JSON null."""
    return F.to_json(F.struct(text.alias("input")), {"ignoreNullFields": "false"})
