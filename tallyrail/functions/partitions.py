"""Assign records to topic partitions the same way as Kafka's default partitioner."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit

from tallyrail.functions.columns import map_lookup
from tallyrail.model import TOPIC_PARTITIONS

# MurmurHash2 seed and multiplier used by Kafka producers.
_SEED = 0x9747B28C
_MULTIPLIER = 0x5BD1E995


def murmur2(col_name: str) -> Column:
    """Return the unsigned 32-bit MurmurHash2 of a column's UTF-8 bytes, treating null as empty."""
    data = f"binary(coalesce(`{col_name}`, ''))"
    size = f"length({data})"

    def read_word(start: str) -> str:
        byte_exprs = (
            f"substring({data}, {start} + {offset}, 1)" for offset in (4, 3, 2, 1)
        )
        return f"bigint(conv(hex(concat({', '.join(byte_exprs)})), 16, 10))"

    def multiply(value: str) -> str:
        return f"((({value}) * {_MULTIPLIER}L) & {2**32 - 1}L)"

    def xor_shift(value: str, shift: int) -> str:
        return f"(({value}) ^ shiftright({value}, {shift}))"

    word_offsets = f"slice(sequence(0, {size}, 4), 1, int({size} div 4))"
    words = f"transform({word_offsets}, start -> {multiply(read_word('start'))})"
    mix = f"{multiply('state')} ^ {multiply(xor_shift('word', 24))}"
    tail_bytes = read_word(f"{size} - {size} % 4")
    tail = f"if({size} % 4 = 0, state, {multiply(f'state ^ {tail_bytes}')})"
    hash_state = f"aggregate({words}, {_SEED}L ^ {size}, (state, word) -> {mix}, state -> {tail})"
    final_mix = xor_shift(multiply(xor_shift("state", 13)), 15)
    return expr(f"transform(array({hash_state}), state -> {final_mix})[0]")


def partition_no(partition_counts: Mapping[str, int] = TOPIC_PARTITIONS) -> Column:
    """Return the ``topic`` partition for ``record_key``. Unlisted topics have one partition."""
    if min(partition_counts.values(), default=1) < 1:
        raise ValueError("a topic needs at least one partition")
    num_partitions = coalesce(map_lookup("topic", partition_counts), lit(1))
    return (murmur2("record_key").bitwiseAND(2**31 - 1) % num_partitions).cast("int")
