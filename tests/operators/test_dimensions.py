from unittest.mock import patch

from tallyforge.operators import dimensions
from tallyforge.operators.dimensions import commonest_values
from tallyforge.operators.joins import split_duplicate_candidates
from tallyforge.sources.tables import small_table
from tests.support import assert_same_rows


def test_mode_is_computed_per_attribute_and_ignores_nulls(spark):
    rows = [("mixed", "b", "x"), ("mixed", "b", "y"), ("mixed", "b", None)]
    rows += [("mixed", "a", "z"), ("alike", "", None), (None, "a", "x")] * 2
    rows += [
        ("tie", "a", "x"),
        ("tie", "B", "x"),
        ("gaps", "a", None),
        ("gaps", None, "x"),
    ]
    df = small_table(
        spark, [*rows, ("bare", None, None)], "key string, one string, two string"
    )
    assert_same_rows(
        commonest_values(df, "key", ["one", "two"]),
        [
            ("mixed", "b", "z", True),
            ("alike", "", None, False),
            ("tie", "B", "x", True),
            ("gaps", "a", "x", False),
            ("bare", None, None, False),
        ],
    )
    assert commonest_values(df.limit(0), "key", ["one", "two"]).isEmpty()


def test_only_keys_with_conflicting_values_are_unpivoted(spark):
    df = spark.range(3000).selectExpr("id div 3 AS key", "if(id = 7, 'a', 'b') AS mode")
    with patch.object(
        dimensions, "unpivot_text", wraps=dimensions.unpivot_text
    ) as unpivot_spy:
        modes_df = commonest_values(df, "key", ["mode"])
    assert_same_rows(modes_df, [(key, "b", key == 2) for key in range(1000)])
    assert_same_rows(
        unpivot_spy.call_args.args[0].select("key", "mode"), [(2, "a"), (2, "b")]
    )


def test_splits_unique_keys_from_duplicate_keys(spark):
    unique_rows = [(1, "a"), (2, "a")]
    duplicate_rows = [(3, "a"), (3, "b"), *[(4, "a"), (None, "a")] * 2]
    splits = split_duplicate_candidates(
        small_table(spark, unique_rows + duplicate_rows, "id long, note string"), "id"
    )
    for split_df, expected in zip(splits, (unique_rows, duplicate_rows), strict=True):
        assert_same_rows(split_df, expected)
