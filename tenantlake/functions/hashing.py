"""Repeatable randomness as column expressions.

``rand(seed)`` depends on how rows fall into partitions, so every random draw
in the library is a hash of (seed, salt, key) instead.  ``hash_rank`` reads
the first 15 hex digits of an MD5 digest as a non-negative long, which any SQL
engine with ``md5`` can reproduce; ``hash_guid`` formats the whole digest as
a 36-character lower-case guid.

``shuffled`` draws without replacement: it maps the positions 0 to n - 1 onto each
other in a random order, one position at a time, so the first k positions of a
shuffled pool are known without shuffling it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _key(seed: int | str, salt: str, *keys: Column | str) -> Column:
    parts = [F.lit(str(seed)), F.lit(salt)]
    parts += [F.coalesce(F.col(k).cast("string") if isinstance(k, str) else k.cast("string"), F.lit(""))
              for k in keys]
    return F.concat_ws(":", *parts)


def hash_rank(seed: int | str, salt: str, *keys: Column | str) -> Column:
    """A repeatable pseudo-random long in [0, 2**60) for each row."""
    digest = F.md5(_key(seed, salt, *keys))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def hash_guid(seed: int | str, salt: str, *keys: Column | str) -> Column:
    """A repeatable guid, the MD5 digest in 8-4-4-4-12 form."""
    d = F.md5(_key(seed, salt, *keys))
    return F.concat_ws("-", F.substring(d, 1, 8), F.substring(d, 9, 4), F.substring(d, 13, 4),
                       F.substring(d, 17, 4), F.substring(d, 21, 12))


# Rounds of swaps in a shuffle; each moves a position with even odds.
ROUNDS = 32
PRIME, HALF = 2 ** 31 - 1, 2 ** 30


def shuffle_rounds(seed: int | str, salt: str, n: int, *keys: Column | str) -> Column:
    """The random numbers of one shuffle of ``n`` positions; each value of ``keys`` has a shuffle of its own."""
    # Drawn in a step of its own: a number that is used twice would be hashed twice.
    draws = F.transform(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), lambda i: F.struct(
        hash_rank(seed, f"{salt}:pair", *keys, i).alias("pair"), hash_rank(seed, f"{salt}:odds", *keys, i).alias("odds")))
    return F.transform(draws, lambda draw: F.struct(
        F.pmod(draw["pair"], F.lit(n)).alias("pair"), (F.pmod(draw["odds"], F.lit(HALF)) + 1).alias("factor"),
        F.shiftright(draw["odds"], 30).alias("term")))


def shuffled(position: Column, n: int, rounds: Column) -> Column:
    """Where ``position`` goes when ``n`` positions are shuffled.

    Every round pairs all positions up, those that add up to the round's number
    modulo ``n``, and swaps about half of the pairs.
    """
    def swap(at: Column, r: Column) -> Column:
        other = F.pmod(r["pair"] - at, F.lit(n))
        coin = (r["factor"] * (F.greatest(at, other) % PRIME) + r["term"]) % PRIME % 2
        return F.when(coin == 1, other).otherwise(at)
    return F.aggregate(rounds, position.cast("bigint"), swap)


def _key_sql(seed: int | str, salt: str, keys_sql: tuple[str, ...], salt_sql: str | None = None) -> str:
    parts = ", ".join(f"coalesce(CAST({k} AS VARCHAR), '')" for k in keys_sql)
    return f"concat_ws(':', '{seed}', {salt_sql or "'" + salt + "'"}, {parts})"


def hash_rank_sql(seed: int | str, salt: str, *keys_sql: str) -> str:
    """The same rank as ``hash_rank`` written for DuckDB, for checking queries."""
    return f"CAST(('0x' || substr(md5({_key_sql(seed, salt, keys_sql)}), 1, 15)) AS BIGINT)"


def hash_guid_sql(seed: int | str, salt: str, *keys_sql: str, salt_sql: str | None = None) -> str:
    """The same guid as ``hash_guid`` written for DuckDB; ``salt_sql`` replaces the salt with an expression."""
    d = f"md5({_key_sql(seed, salt, keys_sql, salt_sql)})"
    return (f"concat_ws('-', substr({d}, 1, 8), substr({d}, 9, 4), substr({d}, 13, 4), substr({d}, 17, 4), "
            f"substr({d}, 21, 12))")


def shuffled_sql(position_sql: str, n_sql: str, seed: int | str, salt: str, *keys_sql: str) -> str:
    """The same position as ``shuffled`` written for DuckDB."""
    bits = hash_rank_sql(seed, f"{salt}:odds", *keys_sql, "r")
    other = f"({hash_rank_sql(seed, f'{salt}:pair', *keys_sql, 'r')} % {n_sql} - x + {n_sql}) % {n_sql}"
    coin = f"(({bits} % {HALF} + 1) * (greatest(x, {other}) % {PRIME}) + ({bits} >> 30)) % {PRIME} % 2"
    return (f"list_reduce(range({ROUNDS}), lambda x, r: CASE WHEN {coin} = 1 THEN {other} ELSE x END, "
            f"CAST({position_sql} AS BIGINT))")
