"""Fuzz the JSON and price parsers against Python's standard library using random and deliberately corrupted input."""

import json
import random
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from pyspark.sql import functions as F

from tallyhouse.functions.documents import with_json_fields
from tallyhouse.functions.parsing import parse_price
from tests.support import make_df

NUM_FUZZ_CASES = 20_000


def evaluate_column_function(spark, column_fn, texts) -> dict:
    input_df = make_df(spark, "text string", zip(texts)).repartition(4)
    return dict(input_df.select("text", column_fn(F.col("text"))).collect())


def random_value(rng: random.Random, depth: int):
    kind = rng.randrange(4 if depth else 2)
    if kind == 0:
        return rng.choice([None, True, False, 0, -12, 2.5, 1e30])
    if kind == 1:
        return "".join(rng.choices("a é'\"\\{}[],:\n", k=rng.randrange(4)))
    values = [random_value(rng, depth - 1) for _ in range(rng.randrange(3))]
    return values if kind == 2 else dict(zip("ab", values))


def parse_fields_with_python(body: str) -> list[tuple] | None:
    try:
        document = json.loads(body, object_pairs_hook=tuple)
    except ValueError:
        return None
    return list(document) if isinstance(document, tuple) else None


def test_json_validation_and_parsing_match_python_on_corrupted_documents(spark):
    rng, bodies = random.Random(1), set()
    while len(bodies) < NUM_FUZZ_CASES:
        document = {
            name: random_value(rng, 3)
            for name in rng.sample(["a", "b", 'c"', ""], rng.randrange(4))
        }
        body = json.dumps(
            document, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 0])
        )
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(body) + 1)
            body = (
                body[:pos]
                + rng.choice(["", *"{}[]\",:'\\ \t0-.e/"])
                + body[pos + rng.randrange(2) :]
            )
        bodies.add(body)
    expected = {
        body: fields
        for body in bodies
        if (fields := parse_fields_with_python(body)) is not None
    }
    valid_rows = with_json_fields(make_df(spark, "body string", zip(bodies))).collect()
    assert {row.body for row in valid_rows} == expected.keys()
    for body, field_names, raw_values in valid_rows:
        values = [json.loads(text, object_pairs_hook=tuple) for text in raw_values]
        assert list(zip(field_names, values))[::-1] == expected[body]


def test_parse_price_matches_python_decimal(spark):
    def parse_with_decimal(text: str) -> Decimal | None:
        try:
            price = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
        except InvalidOperation:
            return None
        return price if abs(price) < 10**8 else None

    rng = random.Random(3)
    texts = {
        "".join(rng.choices("0001459999.+-e ", k=rng.randrange(11)))
        for _ in range(NUM_FUZZ_CASES)
    }
    assert {
        text: actual
        for text, actual in evaluate_column_function(spark, parse_price, texts).items()
        if actual != parse_with_decimal(text)
    } == {}
