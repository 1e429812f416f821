"""Column expressions shared by every job."""

from herdline.functions.parsing import (
    NUMBER_PATTERN,
    is_number,
    checked_number,
    parse_number,
    floor_seconds,
    truncate_to_long,
    magnitude,
)
from herdline.functions.paths import (
    file_name,
    file_stem,
    stem_head,
    stem_tail,
    cow_id_from_path,
    is_valid_cow_id,
    tag_for_cow,
    sensor_path_for,
)

__all__ = [
    "NUMBER_PATTERN",
    "is_number",
    "checked_number",
    "parse_number",
    "floor_seconds",
    "truncate_to_long",
    "magnitude",
    "file_name",
    "file_stem",
    "stem_head",
    "stem_tail",
    "cow_id_from_path",
    "is_valid_cow_id",
    "tag_for_cow",
    "sensor_path_for",
]
