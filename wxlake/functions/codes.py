"""Provider weather codes mapped to the condition code ``coco`` (1-27).

Each table lists, for every condition code in ascending order, the provider
codes that map to it.  Anything unlisted maps to NULL.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# MOSMIX forecast "ww" codes by condition code.
MOSMIX_CODES: dict[int, list[int]] = {
    1: [0], 2: [1], 3: [2], 4: [3], 5: [45, 49], 7: [61, 51], 8: [63, 53], 9: [65, 55], 10: [66, 56],
    11: [67, 57], 12: [68], 13: [69], 14: [71], 15: [73], 16: [75], 17: [80], 18: [81, 82], 19: [83],
    20: [84], 21: [85], 22: [86], 25: [95],
}

# National hourly present-weather codes by condition code.
DWD_CODES: dict[int, list[int]] = {
    1: [0, 2], 2: [1, 101], 3: [3, 100, 102, 103],
    5: [11, 12, 28, 40, 41, 42, 43, 44, 45, 46, 47, 48, 49, 120, 130, 131, 132, 133, 134],
    6: [135],
    7: [50, 51, 58, 60, 61, 151, 157, 161, 181],
    8: [21, 52, 53, 59, 62, 63, 123, 150, 152, 158, 160, 162, 182],
    9: [54, 55, 64, 65, 153, 163, 183, 184],
    10: [24, 56, 66, 125, 154, 155, 164, 165],
    11: [57, 67, 156, 166],
    12: [23, 68, 167],
    13: [69, 168],
    14: [70, 71, 171, 177, 185],
    15: [22, 72, 73, 124, 170, 172, 186],
    16: [74, 75, 173, 187],
    17: [25, 80], 18: [81, 82], 19: [83, 87], 20: [84, 88], 21: [26, 85], 22: [86], 23: [13],
    24: [27, 89, 90, 189],
    25: [17, 29, 91, 93, 95, 96, 98, 126, 190, 191, 192, 193],
    26: [92, 94, 97, 99, 194, 195, 196],
    27: [199],
}

# Current-observation ("POI") weather codes by condition code.
POI_CODES: dict[int, list[int]] = {
    1: [1], 2: [2], 3: [3], 4: [4], 5: [5], 6: [6], 7: [7], 8: [8], 9: [9], 10: [10], 11: [11], 12: [12],
    13: [13], 14: [14], 15: [15], 16: [16], 17: [18], 18: [19], 19: [20, 24], 20: [21, 25], 21: [22],
    22: [23], 23: [26], 24: [17], 25: [27, 29], 26: [28, 30], 27: [31],
}

# Point-forecast symbol names (text before the first "_") by condition code.
# The doubled "s" in two names is how the provider spells them.
METNO_SYMBOLS: dict[int, list[str]] = {
    1: ["clearsky"], 2: ["fair"], 3: ["cloudy", "partlycloudy"], 5: ["fog"], 7: ["lightrain"], 8: ["rain"],
    9: ["heavyrain"], 12: ["lightsleet", "sleet"], 13: ["heavysleet"], 14: ["lightsnow"], 15: ["snow"],
    16: ["heavysnow"], 17: ["lightrainshowers", "rainshowers"], 18: ["heavyrainshowers"],
    19: ["lightsleetshowers", "sleetshowers"], 20: ["heavysleetshowers"],
    21: ["lightsnowshowers", "snowshowers"], 22: ["heavysnowshowers"],
    25: ["lightrainandthunder", "lightrainshowersandthunder", "lightsleetandthunder", "lightsnowandthunder",
         "lightssleetshowersandthunder", "lightssnowshowersandthunder", "rainandthunder",
         "rainshowersandthunder", "sleetandthunder", "sleetshowersandthunder", "snowandthunder",
         "snowshowersandthunder"],
    26: ["heavyrainandthunder", "heavyrainshowersandthunder", "heavysleetandthunder",
         "heavysleetshowersandthunder", "heavysnowandthunder", "heavysnowshowersandthunder"],
}

# METAR weather groups (without intensity prefix) by condition code.
METAR_GROUPS: dict[int, list[str]] = {
    5: ["FG", "BR", "MIFG", "BCFG", "HZ"], 7: ["DZ", "DZRA"], 8: ["RA"], 10: ["FZRA", "FZDZ"],
    12: ["RASN", "SG", "IC"], 15: ["SN"], 17: ["SHRA"], 21: ["SHSN"], 24: ["PL", "GR", "GS"],
    25: ["TS", "TSRA"], 27: ["PO", "SQ", "FC", "SS", "DS"],
}


def _lookup(table: dict, key: Column) -> Column:
    pairs = list(chain.from_iterable((F.lit(code), F.lit(coco)) for coco, codes in table.items() for code in codes))
    return F.try_element_at(F.create_map(*pairs), key)


def condition_mosmix(c) -> Column:
    return _lookup(MOSMIX_CODES, F.col(c).cast("int") if isinstance(c, str) else c.cast("int"))


def condition_dwd(c) -> Column:
    return _lookup(DWD_CODES, F.col(c).cast("int") if isinstance(c, str) else c.cast("int"))


def condition_poi(c) -> Column:
    return _lookup(POI_CODES, F.col(c).cast("int") if isinstance(c, str) else c.cast("int"))


def condition_metno(symbol) -> Column:
    s = F.col(symbol) if isinstance(symbol, str) else symbol
    return _lookup(METNO_SYMBOLS, F.substring_index(s, "_", 1))


def condition_metar(group) -> Column:
    g = F.col(group) if isinstance(group, str) else group
    return _lookup(METAR_GROUPS, F.regexp_replace(g, r"^[+-]", ""))


def sky_cover(code) -> Column:
    c = F.col(code) if isinstance(code, str) else code
    return F.when(c.between(0, 8), c)
