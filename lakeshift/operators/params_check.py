"""Plain-Python statement of the parameter rules, used to check the Spark operators.

It applies the same repair pattern with the ``regex`` module and parses with the
standard ``json`` module, one row at a time, for small test inputs only.
"""

import json

from lakeshift.functions.config import ABSENT_VALUE_PATTERN, CONFIG_KEYS


def parse_config_text(text):
    """Dict of the configuration keys, or None when the text does not parse."""
    import regex

    if text is None or text == "":
        return None
    repaired = regex.sub(ABSENT_VALUE_PATTERN, r'\1""', text)
    try:
        value = json.loads(repaired)
    except ValueError:
        return None
    if not isinstance(value, dict):
        return None
    return {k: (None if value.get(k) is None else str(value.get(k))) for k in CONFIG_KEYS}


def expected_problems(config_params, target_container, type_of_data):
    parsed = parse_config_text(config_params)
    problems = []
    if parsed is None:
        problems.append("config_unparseable")
    else:
        problems += [f"missing:{k}" for k in CONFIG_KEYS if parsed[k] in (None, "")]
    if (target_container or "").strip() == "":
        problems.append("empty_target_container")
    if (type_of_data or "").strip() == "":
        problems.append("empty_type_of_data")
    return problems
