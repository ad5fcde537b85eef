import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

from cotejo.plans.amounts import RECOMPUTED_COLUMNS, with_recomputed_amounts
from tests.builders import make_dataframe

INPUT_SCHEMA = (
    "nov_dias_cobrados decimal(18,6), nov_valor_prima_dia decimal(18,6), nov_descuento decimal(18,6), "
    "mv_iva_pct decimal(7,4)"
)

# Maps "days premium discount rate" to the expected "gross discounted tax net". A dash means null.
TEST_VECTORS = {
    "10 100 -100 19": "1000 900 171 1071",
    "3 1.115 - 19": "3.35 3.35 0.64 3.99",
    "1 10 -12.50 5": "10 -2.50 -0.13 -2.63",
    "10 100 -100 -19": "1000 900 171 1071",
    "10 100 -1000 19": "1000 0 0 0",
    "10 100 -100 -": "1000 900 0 900",
    "- 100 50 19": "0 50 9.50 59.50",
    "1 1.004 0.004 0": "1 1 0 1",
    "0.5 0.009999 - 0": "0 0 0 0",
    "1 0.01 - 49.995": "0.01 0.01 0 0.01",
}


def parse_decimals(text: str) -> tuple:
    return tuple(None if token == "-" else Decimal(token) for token in text.split())


def recomputed(spark, inputs) -> dict:
    df = make_dataframe(spark, INPUT_SCHEMA, inputs).repartition(2)
    return {
        row[:4]: row[4:]
        for row in with_recomputed_amounts(df)
        .select(*df.columns, *RECOMPUTED_COLUMNS)
        .collect()
    }


def test_amounts_are_rounded_at_each_step(spark):
    expected = {
        parse_decimals(inputs): parse_decimals(amounts)
        for inputs, amounts in TEST_VECTORS.items()
    }
    assert recomputed(spark, expected) == expected


def test_amounts_match_exact_arithmetic_across_decimal_range(spark):
    rng = random.Random(0)

    def random_decimal(precision: int, scale: int) -> Decimal:
        return Decimal(
            rng.choice([-1, 1]) * rng.randrange(10 ** rng.randint(1, precision))
        ).scaleb(-scale)

    def round_to_cents(amount: Decimal) -> Decimal:
        return amount.quantize(Decimal("0.01"), ROUND_HALF_UP)

    expected = {}
    with localcontext(prec=80):
        max_inputs = parse_decimals("999999999999.999999 " * 3 + "999.9999")
        for inputs in [
            max_inputs,
            *(
                (
                    random_decimal(18, 6),
                    random_decimal(18, 6),
                    random_decimal(18, 6),
                    random_decimal(7, 4),
                )
                for _ in range(2000)
            ),
        ]:
            days, premium, discount, rate = inputs
            gross = round_to_cents(days * premium)
            discounted = round_to_cents(gross + discount)
            tax = round_to_cents(discounted * abs(rate) / 100)
            expected[inputs] = gross, discounted, tax, discounted + tax
    assert recomputed(spark, expected) == expected
