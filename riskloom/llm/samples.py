"""Size-limited samples of labelled rows for training classifiers."""

from pyspark.sql import DataFrame

from riskloom.llm.staging import materialize
from riskloom.operators.sampling import sample_per_class


def balanced_sample(
    df: DataFrame, label_col: str, max_examples: int, seed: int
) -> DataFrame:
    """Return a stratified sample of at most ``max_examples`` rows, with each label's ``class_size``.

    Every class has the same quota. Selection depends only on ``doc_id``. Rows with a null id or label are excluded.
    """
    labelled_df = df.dropna(subset=["doc_id", label_col])
    num_classes = labelled_df.select(label_col).distinct().count()
    if num_classes > max_examples:
        raise ValueError(
            f"There are {num_classes:,} values of {label_col}, more than the {max_examples:,} examples allowed."
        )
    return materialize(
        sample_per_class(
            labelled_df, "doc_id", label_col, max_examples // max(num_classes, 1), seed
        )
    )
