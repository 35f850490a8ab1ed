from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tripmart.functions.keys import packed_key
from tripmart.operators.frames import create_df_from_rows
from tripmart.schemas import STRING, build_schema


def test_packed_keys_do_not_collide(spark):
    # Synthetic IDs that would collide under naive hex decoding.
    ids = [
        "6a" * 32,
        "6A" * 32,
        "j" * 32,
        "6a" * 32 + "\n",
        "6a" * 31,
        "0a",
        "a",
        "",
        None,
    ]
    df = create_df_from_rows(
        spark, [(raw_id,) for raw_id in ids], build_schema(id=STRING)
    )
    packed_by_id = dict(df.select("id", F.hex(packed_key(col("id")))).collect())
    assert len(set(packed_by_id.values())) == len(ids)
    assert packed_by_id[None] is None
