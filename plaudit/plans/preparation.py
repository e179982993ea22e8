"""Validate, limit and split the reviews before modelling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.functions import splits
from plaudit.functions.text import has_words
from plaudit.operators.sampling import limit_by_key, with_split
from plaudit.operators.skew import join_lookup
from plaudit.plans.common import (
    held_out,
    read_reviews,
    write_and_reload,
    fill_missing_groups,
)
from plaudit.sources.tables import (
    MODEL_INPUT,
    as_model_input,
    read_table,
    require_model_columns,
    table_path,
)
from plaudit.storage.workspace import materialize, output_folder


def validate_reviews(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Flag reviews that would break or distort features, fitting or ranking, with the reason.

    Raises an error if a model input column is missing or has the wrong type.
    """
    reviews = spark.read.parquet(table_path(data_dir, "reviews"))
    require_model_columns(reviews)

    text, useful = F.col("text"), F.col("useful")
    row_checks = {
        "text_problem": F.when(text.isNull(), "null_text").when(
            ~has_words(text), "no_words"
        ),
        "label_problem": F.when(useful.isNull(), "null_label").when(
            useful < 0, "negative_label"
        ),
        "business_problem": F.when(F.col("business_id").isNull(), "null_business"),
    }
    checked = materialize(
        reviews.withColumns(row_checks)
        .groupBy("review_id", "business_id", "user_id", *row_checks)
        .agg(F.count("*").alias("copies"))
    )

    def check_foreign_key(key: str, table: str, error_code: str) -> DataFrame:
        valid_keys = read_table(spark, data_dir, table).select(key)
        unmatched = join_lookup(
            checked.dropna(subset=key), valid_keys, key, ["review_id"], "left_anti"
        )
        return unmatched.select(
            "review_id", F.lit(error_code).alias("problem"), "copies"
        )

    error_codes = F.array(F.when(F.col("copies") > 1, "repeated"), *row_checks)
    errors = (
        checked.select("review_id", F.explode(error_codes).alias("problem"), "copies")
        .filter(F.col("problem").isNotNull())
        .union(check_foreign_key("business_id", "businesses", "unknown_business"))
        .union(check_foreign_key("user_id", "reviewers", "unknown_user"))
    )
    return write_and_reload(
        output_folder(spark, output_dir) / "flagged_reviews", errors
    )


def project_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the five model input columns, renamed to match the model input schema."""
    return as_model_input(read_table(spark, data_dir, "reviews")).select(*MODEL_INPUT)


def limit_rows(spark: SparkSession, data_dir: str, *, limit: int = 1000) -> DataFrame:
    """Return the reviews with the smallest ids, as a deterministic subset for trial runs."""
    return limit_by_key(project_reviews(spark, data_dir), "review_id", limit).distinct()


def train_test_split(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Split the reviews 70/30 into the tables ``train`` and ``test``, and assign folds."""
    output = output_folder(spark, output_dir)
    reviews = read_reviews(spark, data_dir, *MODEL_INPUT[1:], "is_train")
    train_df = write_and_reload(
        output / "train", reviews.filter("is_train").select(*MODEL_INPUT).distinct()
    )
    test_df = write_and_reload(
        output / "test", held_out(reviews).select(*MODEL_INPUT).distinct()
    )
    fold_cols = (
        F.when(F.col("is_train"), splits.assign_fold("review_id", num_folds)).alias(
            f"fold_of_{num_folds}"
        )
        for num_folds in (2, 4)
    )
    combined = with_split(train_df.union(test_df))
    return combined.select("review_id", "business_id", "label", "is_train", *fold_cols)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and the mean label for the input, the training set and the test set."""
    reviews = read_reviews(spark, data_dir, "business_id", "label", "is_train")
    subsets = F.array(
        F.lit("all"), F.when(F.col("is_train"), "train").otherwise("test")
    )
    count_exprs = {
        "input_rows": F.sum("count"),
        "reviews": F.count("*"),
        "labelled": F.count("label"),
        "businesses": F.count_distinct("business_id"),
    }
    summary = (
        reviews.groupBy(reviews.columns)
        .count()
        .withColumn("subset", F.explode(subsets))
        .groupBy("subset")
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            F.avg("label").alias("mean_label"),
        )
    )
    return fill_missing_groups(
        summary, "subset", ["all", "train", "test"], list(count_exprs)
    )
