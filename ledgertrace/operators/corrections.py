"""Right addresses for mistyped ones."""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from ledgertrace.operators.watchlist import well_formed
from ledgertrace.session import materialize

# The digits of the two address encodings, in order of their value.
BASE58_DIGITS = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32_DIGITS = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
# The generator of the bech32 checksum (BIP 173).
BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def has_right_checksum(address: str) -> bool:
    """Whether an address of either form ends in the checksum of the rest."""
    if address.startswith("bc1"):
        # The prefix "bc" counts as the high bits of its letters, a zero and their low bits.
        values = [3, 3, 0, 2, 3, *map(BECH32_DIGITS.find, address[3:])]
        check = 1
        for value in values:
            top, check = check >> 25, (check & 0x1FFFFFF) << 5 ^ value
            for i, part in enumerate(BECH32_GENERATOR):
                check ^= part * (top >> i & 1)
        return min(values) >= 0 and check == 1
    number = 0
    for digit in map(BASE58_DIGITS.find, address):
        if digit < 0:
            return False
        number = number * 58 + digit
    # A kind of address, a hash of 20 bytes and four bytes of checksum; each leading zero byte is a "1".
    if number >= 1 << 200:
        return False
    raw = number.to_bytes(25, "big")
    zeros = len(raw) - len(raw.lstrip(b"\0"))
    return zeros == len(address) - len(address.lstrip("1")) and sha256(sha256(raw[:21]).digest()).digest()[:4] == raw[21:]


@F.pandas_udf(BooleanType())
def _right_checksum(addresses: pd.Series) -> pd.Series:
    return addresses.map(has_right_checksum).astype(bool)


def _halves(text: Column, length: Column) -> Column:
    """Keys of the first and the second half that an address of ``length`` has if it starts or ends like ``text``."""
    first = F.floor(length / 2).cast("int")
    return F.array(F.xxhash64(length, F.lit("first"), F.left(text, first)), F.xxhash64(length, F.lit("second"), F.right(text, length - first)))


def propose_corrections(typed: DataFrame, addresses: DataFrame) -> DataFrame:
    """Addresses that texts which match none may stand for: typed, valid, address and edits.

    ``typed`` has a column of that name, ``addresses`` has (address).  NULL and exact addresses are left out, and
    repeated texts count once.  A text is compared without white space at its ends, and in lower case if it then
    starts with 'bc1'.  There is a row for each address that equals it so (edits 0) or differs by one character
    added, left out or replaced (edits 1), or else one row without an address.  ``valid`` tells whether the
    text so cleaned is itself an address with a right checksum, though the ledger doesn't know it.

    One edit leaves the first or the second half of an address as it is, so each address is looked up by its two
    halves and only those that share one with a text are compared with it.
    """
    addresses = addresses.select("address").where(F.col("address").isNotNull())
    texts = materialize(typed.select("typed").where(F.col("typed").isNotNull()).distinct())
    exact = materialize(addresses.join(texts.select(F.col("typed").alias("address")), "address", "left_semi").distinct())
    bare = F.regexp_replace("typed", r"^\s+|\s+$", "")
    clean = F.when(F.lower(F.left(bare, F.lit(3))) == "bc1", F.lower(bare)).otherwise(bare)
    texts = materialize(texts.join(exact, texts["typed"] == exact["address"], "left_anti").select("typed", clean.alias("clean")))

    lengths = F.transform(F.array(F.lit(-1), F.lit(0), F.lit(1)), lambda more: F.length("clean") + more)
    keys = F.flatten(F.transform(F.filter(lengths, lambda n: n >= 0), lambda n: _halves(F.col("clean"), n)))
    wanted = materialize(texts.select("typed", "clean", F.explode(keys).alias("key")))
    near = addresses.select("address", F.explode(_halves(F.col("address"), F.length("address"))).alias("key")).join(wanted, "key")
    edits = F.levenshtein("clean", "address", 1)
    found = materialize(near.select("typed", "address", edits.alias("edits")).where("edits >= 0").distinct())

    valid = well_formed(F.col("clean")) & _right_checksum("clean")
    return texts.select("typed", valid.alias("valid")).join(found, "typed", "left").select("typed", "valid", "address", "edits")
