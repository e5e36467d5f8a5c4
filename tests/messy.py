"""Generate a small synthetic register with frequent key collisions, duplicates and nulls."""

import random
from datetime import datetime, timedelta

from onemark.schemas import PHOTO_KINDS
from tests.tables import OPEN_END_DATE

PROJECTS = [
    *["4870", " 4870 ", "4870 B", "4870  b x", "48701"],
    *["Obra 7", "OBRA 7", "Açude", "A%", ""],
]
NAMES = [
    *[
        "SEDE 1",
        " sede 1",
        "SEDE1",
        "Sede-1",
        "SEDE\t1",
        "SEDE\n1",
        "SEDE\u00a01",
        "SEEDE 1",
    ],
    *[
        "RN 12",
        "rn 120",
        "RN_12",
        "RN%12",
        "RN\\12",
        "RN,12",
        "RM 12",
        "RN 1😀2",
        "RN 21",
    ],
    *["Vértice", "Ve\u0301rtice", "VERTICE", "-", "+", "", "  "],
]
SITE_WORDS = "muro cerca poste ponte norte sul leste km 10 20 30 pátio".split()
TIMESTAMPS = [
    datetime(2021, 2, 1),
    datetime(2023, 3, 12, 1, 55),
    datetime(2024, 7, 1),
    datetime(2025, 10, 1),
    datetime(2026, 1, 1),
]
OFFSETS = [
    timedelta(seconds=s) for s in (0, 0, -1e-6, 1e-6, 0.5, 600, 1200.000001, 3600, 3601)
]


def make_messy_tables(seed, size=400):
    rng = random.Random(seed)

    def maybe_null(value, null_rate=0.08):
        return None if rng.random() < null_rate else value

    def random_timestamp():
        return maybe_null(rng.choice(TIMESTAMPS) + rng.choice(OFFSETS))

    def random_id(prefix, count):
        return maybe_null(
            f"{rng.choice([prefix] * 30 + [prefix.lower()])}{rng.randrange(count)}",
            0.04,
        )

    def random_project():
        return rng.choice(PROJECTS)

    def random_name():
        return (
            rng.choice(NAMES)
            if rng.random() < 0.8
            else f"P {rng.randrange(size // 20)}"
        )

    def random_validity():
        end = rng.choice(
            [OPEN_END_DATE] * 6
            + [datetime(9999, 12, 31), datetime(9999, 12, 30), random_timestamp()]
        )
        return {
            "gdb_from_date": random_timestamp(),
            "gdb_to_date": maybe_null(end, 0.03),
        }

    def random_point():
        return {
            "objectid": rng.randrange(size),
            "globalid": random_id("B", 2 * size),
            "projeto": maybe_null(random_project()),
            "nome_ponto": maybe_null(random_name()),
            "local_ponto": maybe_null(
                ", ".join(rng.sample(SITE_WORDS, rng.randrange(12)))
            ),
            "tipo_ponto": maybe_null(rng.choice(["pino", "PINO ", "chapa", " "])),
            "cadastrador": maybe_null(rng.choice(["crew a", "crew b", ""])),
            "created_date": random_timestamp(),
            "created_user": maybe_null(
                rng.choice(["login1", "LOGIN1", "login2", f"u{rng.random()}"])
            ),
        }

    def generate_with_duplicates(row_factory, count):
        """Generate rows, about 20% of which duplicate an earlier row with up to two columns changed."""
        rows = [row_factory()]
        while len(rows) < count:
            row = row_factory()
            if rng.random() < 0.2:
                changed_columns = rng.sample(sorted(row), rng.randrange(3))
                row = {
                    **rng.choice(rows),
                    **{column: row[column] for column in changed_columns},
                }
            rows.append(row)
        return rows

    def random_occupation():
        return {
            "objectid": rng.randrange(2 * size),
            "globalid": random_id("O", 3 * size),
            "parentglobalid": random_id("B", 2 * size),
            "created_date": random_timestamp(),
            **random_validity(),
        }

    def random_photo():
        return {
            "objectid": rng.randrange(size),
            "globalid": random_id("F", 2 * size),
            "parentglobalid": random_id("O", 3 * size),
        }

    def random_attachment():
        return {
            "rel_globalid": random_id("F", 2 * size),
            "file_name": maybe_null("image.jpg"),
            "image": maybe_null(bytes(rng.randrange(60))),
        }

    def random_canonical_names():
        return {
            "canonical_project": maybe_null(random_project()),
            "canonical_point": maybe_null(random_name()),
        }

    def random_alias_rule():
        def random_aliases(value_factory):
            separator = rng.choice([",", " , ", ",\t"])
            return maybe_null(
                separator.join(value_factory() for _ in range(rng.randint(1, 2))), 0.04
            )

        return {
            "projects": random_aliases(random_project),
            "points": random_aliases(random_name),
            **random_canonical_names(),
        }

    def random_pattern_rule():
        def random_pattern(text):
            position = rng.randint(0, len(text))
            wildcard = rng.choice(["", "", "%", "_", "\\"])
            return maybe_null(
                text[:position] + wildcard + text[position + (wildcard == "_") :]
            )

        def random_patterns(value_factory):
            return maybe_null(
                [
                    random_pattern(value_factory())
                    for _ in range(rng.choice([0, 1, 1, 1, 1, 2, 2]))
                ]
            )

        return {
            "projects": random_patterns(random_project),
            "points": random_patterns(random_name),
            **random_canonical_names(),
        }

    def random_edit(edit_id):
        return {
            **random_point(),
            "edit_id": edit_id,
            "objectid": maybe_null(rng.randrange(size - 50, size + 50)),
            "op": maybe_null(
                rng.choice(["insert", "update", "delete"] * 4 + ["INSERT", "merge"])
            ),
            "edited_at": random_timestamp(),
            "received_at": random_timestamp(),
        }

    def random_review():
        return {
            "left_row_id": maybe_null(rng.randrange(size + 20)),
            "right_row_id": maybe_null(rng.randrange(size + 20)),
            "same_point": maybe_null(rng.random() < 0.4),
            "reviewed_at": maybe_null(datetime(2026, 1, rng.randint(1, 31))),
        }

    def random_export_line():
        fields = [
            str(rng.randrange(size + 80)),
            "",
            random_project(),
            random_name(),
            "",
            "",
            "",
            "",
            "",
        ]
        return ",".join(fields[: rng.choice([8, 9, 9, 9])])

    edits = [random_edit(edit_id) for edit_id in range(size)]
    return {
        "bases_history": generate_with_duplicates(
            lambda: {**random_point(), **random_validity()}, size
        ),
        "occupations_history": generate_with_duplicates(random_occupation, 6 * size),
        **{
            f"photos_{kind}": generate_with_duplicates(random_photo, size)
            for kind in PHOTO_KINDS
        },
        "attachments": generate_with_duplicates(random_attachment, 2 * size),
        "alias_rules": generate_with_duplicates(random_alias_rule, size // 8),
        "pattern_rules": generate_with_duplicates(random_pattern_rule, size // 8),
        "point_edits": rng.sample(edits + edits[:40], len(edits) + 40),
        "pair_reviews": [random_review() for _ in range(size // 2)],
        "part": [
            {
                "p_brand": maybe_null(random_project()),
                "p_name": maybe_null(random_name()),
            }
            for _ in range(size)
        ],
        "lineitem": [
            {"l_partkey": maybe_null(rng.randrange(size + 20))} for _ in range(2 * size)
        ],
        "export_lines": [
            {"raw_line": maybe_null(random_export_line())} for _ in range(size)
        ],
    }
