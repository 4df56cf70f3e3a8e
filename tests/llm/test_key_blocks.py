import numpy as np

from tidewater.llm import key_blocks
from tidewater.llm.words import mix


def test_blocks_give_back_keys_and_groups_in_half_the_room():
    keys = np.sort(mix(np.arange(1_000_000, dtype=np.uint64)))
    groups = (keys % np.uint64(70_000)).astype(np.int32)
    blocks = key_blocks._packed(keys, groups)
    back = [key_blocks._unpacked(r["size"], r["planes"]) for r in blocks.to_pylist()]
    assert (np.concatenate([k for k, _ in back]) == keys).all() and (np.concatenate([g for _, g in back]) == groups).all()
    alike = key_blocks._packed(keys, np.zeros(len(keys), np.int32))
    assert sum(len(p) for r in alike.to_pylist() for p in r["planes"]) < 7 * len(keys)


def test_keys_repeated_across_tasks_and_buffers_count_once(spark):
    def parts(batches):
        for batch in batches:
            number = batch.column("id").to_numpy().astype(np.uint64) % np.uint64(700)
            yield mix(number), (number % np.uint64(3)).astype(np.int32)

    rows = spark.range(0, 5_000, 1, 5)
    blocks = rows.mapInArrow(lambda b: key_blocks.key_blocks(parts(b), 100), key_blocks.BLOCKS_SCHEMA)
    assert key_blocks.group_sizes(blocks, 4).tolist() == [234, 233, 233, 0]
