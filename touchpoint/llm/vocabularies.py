"""Read public tokenizer files, whose contents are broadcast to executors."""

import os

from pyspark.sql import SparkSession

from touchpoint.sources.folder import Folder

MAX_FILE_BYTES = 64 << 20


def get_tokenizer_path(filename: str) -> str:
    """Return a file's URI in the local directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{filename}"


def read_vocabulary_file(spark: SparkSession, path: str) -> str:
    """Read text from any Spark-accessible file system, rejecting files too large to broadcast."""
    if Folder(spark, path).size() > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    folder, _, filename = path.rpartition("/")
    return Folder(spark, folder or ".").read_text(filename)
