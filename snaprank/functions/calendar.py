"""Birthday-derived attributes: validity, age bucket, constellation, cycle animal."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Birthday the platform stores when the user gave none.
DEFAULT_BIRTHDAY = "1993-01-01"

# First day of each month's sign, January .. December.
SIGN_START_DAYS = [20, 19, 21, 21, 21, 22, 23, 23, 23, 23, 22, 22]
# Sign that starts in each month, January .. December.
SIGN_NAMES = ["水瓶座", "双鱼座", "白羊座", "金牛座", "双子座", "巨蟹座",
              "狮子座", "处女座", "天秤座", "天蝎座", "射手座", "魔羯座"]

# Twelve-year cycle animals indexed by year mod 12 (0 .. 11).
CYCLE_ANIMALS = ["猴", "鸡", "狗", "猪", "鼠", "牛", "虎", "兔", "龙", "蛇", "马", "羊"]

# Age bucket lower bounds: [6,18) -> 1, [18,25) -> 2, [25,31) -> 3,
# [31,36) -> 4, [36,41) -> 5, 41 and over -> 6.
AGE_BUCKET_STARTS = [6, 18, 25, 31, 36, 41]


def birth_date(birthday: Column) -> Column:
    """Date of a `yyyy-MM-dd` birthday; null for malformed text and the default."""
    ok = birthday.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & (birthday != DEFAULT_BIRTHDAY)
    return F.when(ok, F.try_to_date(birthday, "yyyy-MM-dd"))


def age_on(born: Column, as_of: Column) -> Column:
    """Whole years as floor(days between / 365)."""
    return F.floor(F.datediff(as_of, born) / 365)


def age_bucket(age: Column) -> Column:
    """'1'..'6' for the age ranges above; null below 6 or unknown."""
    expr = F.lit(None).cast("string")
    for i, start in enumerate(AGE_BUCKET_STARTS):
        expr = F.when(age >= start, F.lit(str(i + 1))).otherwise(expr)
    return expr


def constellation(born: Column) -> Column:
    """Western sign of a date; days before a month's start day belong to
    the previous month's sign (early January: 魔羯座)."""
    month, day = F.month(born), F.dayofmonth(born)
    starts = F.array(*[F.lit(d) for d in SIGN_START_DAYS])
    names = F.array(*[F.lit(n) for n in SIGN_NAMES])
    index = F.when(day >= F.element_at(starts, month), month).otherwise((month + 10) % 12 + 1)
    return F.when(born.isNotNull(), F.element_at(names, index))


def cycle_animal(year: Column) -> Column:
    names = F.array(*[F.lit(n) for n in CYCLE_ANIMALS])
    return F.element_at(names, F.pmod(year, F.lit(12)) + 1)
