"""Recording identity parsed from file paths.

Sensor files live at ``main_data/immu/<tag>/<tag>_<date_code>.csv`` and label
files at ``behavior_labels/individual/<cow>_<date_code>.csv``. The file name
without ``.csv`` is split at its first underscore: ``T01_0725_b`` gives the tag
``T01`` and the date code ``0725_b``. Cow ``Cn`` wears tag ``T`` + ``n`` read as
an integer and zero-padded to at least two digits (``C3`` and ``C03`` give
``T03``, ``C1007`` gives ``T1007``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SENSOR_FOLDER = "main_data/immu"
LABEL_FOLDER = "behavior_labels/individual"

_COW_PATTERN = r"^C[0-9]+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(path: str | Column) -> Column:
    """Last segment of a path."""
    return F.substring_index(_col(path), "/", -1)


def file_stem(path: str | Column) -> Column:
    """File name without a trailing ``.csv``."""
    name = file_name(path)
    return F.when(name.endswith(".csv"), F.left(name, F.length(name) - 4)).otherwise(name)


def stem_head(path: str | Column) -> Column:
    """Text before the first underscore of the stem (the whole stem if none)."""
    return F.substring_index(file_stem(path), "_", 1)


def stem_tail(path: str | Column) -> Column:
    """Text after the first underscore of the stem; NULL when there is none."""
    stem = file_stem(path)
    cut = F.instr(stem, "_")
    return F.when(cut > 0, F.substr(stem, cut + 1))


def cow_id_from_path(path: str | Column) -> Column:
    """Upper-cased cow text of a label file (``c07_0725.csv`` gives ``C07``)."""
    return F.upper(stem_head(path))


def is_valid_cow_id(cow_id: str | Column, date_code: str | Column) -> Column:
    """A label file counts when its name has an underscore and cow text ``C<digits>``."""
    return F.coalesce(_col(cow_id).rlike(_COW_PATTERN) & _col(date_code).isNotNull(), F.lit(False))


def tag_for_cow(cow_id: str | Column) -> Column:
    """Collar tag of a valid cow ID, without integer overflow on long IDs."""
    digits = F.regexp_replace(F.substring(_col(cow_id), 2, 1 << 20), r"^0+(?=[0-9])", "")
    padded = F.when(F.length(digits) < 2, F.lpad(digits, 2, "0")).otherwise(digits)
    return F.concat(F.lit("T"), padded)


def sensor_path_for(tag_id: str | Column, date_code: str | Column) -> Column:
    """Path of the sensor file a recording needs."""
    tag = _col(tag_id)
    return F.concat(F.lit(SENSOR_FOLDER + "/"), tag, F.lit("/"), tag, F.lit("_"), _col(date_code), F.lit(".csv"))
