"""Reference data for personal names: common given names, titles, and family name spelling rules."""

from __future__ import annotations

import hashlib
import hmac
from itertools import chain
from typing import NamedTuple

# Common given names by script and gender.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """Alice Ana Anna Barbara Carmen Catherine Charlotte Claire Elena Elizabeth Emily Emma Fatima
        Hannah Isabel Jane Jennifer Jessica Julia Laura Linda Lucía Margaret Maria María Marie Mary Monika Olivia
        Patricia Priya Sabine Sarah Sophie Susan Ursula""".split(),
    (
        "Latin",
        "male",
    ): """Ahmed Andrew Antonio Carlos Charles Daniel David François George Hans Jacques James Javier
        John José Joseph Juan Klaus Luis Manuel Matthew Michael Miguel Mohammed Paul Peter Pierre Rahul Richard
        Robert Stefan Thomas William Wolfgang""".split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}
ALL_GIVEN_NAMES = tuple(chain.from_iterable(GIVEN_NAMES.values()))
# Honorifics that precede a name, in their usual casing and punctuation.
TITLES = tuple(
    """Dr Dr. Frau Herr Herrn Madame Miss Mme Monsieur Mr Mr. Mrs Mrs. Ms Ms. Prof. Professor Señor Señora Sr. Sra.
    господин госпожа κύριος κυρία""".split()
)
# Self-introduction phrases in English, German, French, Spanish and Russian.
INTRODUCTIONS = (
    "my name is",
    "mein name ist",
    "ich heiße",
    "je m'appelle",
    "je m’appelle",
    "me llamo",
    "меня зовут",
)
# Particles that may precede a family name.
PARTICLES = tuple("bin da de del den der di dos du la le van von".split())
# Suffixes that mark gender in Slavic and Greek family names and in many given names.
GENDERED_ENDING = "(?:[ое]ва?|ина?|ский|ская|[ая]|[oe]va?|sk[ia]|[ao]|ος|ου|ης?|ας?)$"


class NameAlphabet(NamedTuple):
    """The letters used to generate synthetic family names in a script.

    No letter in ``finals`` completes a gendered suffix, so distinct names cannot collide once suffixes are added.
    """

    consonants: str
    vowels: str
    finals: str


NAME_ALPHABETS = {
    "Cyrillic": NameAlphabet("бвгдзклмнпрстф", "аеиоу", "дзлмрт"),
    "Greek": NameAlphabet("βγδζθκλμνπρστφ", "αεηιο", "κλνρτ"),
    "Latin": NameAlphabet("bdfgklmnprstvz", "aeiou", "lnrst"),
}


def build_given_name_mapping(key: str) -> dict[str, str]:
    """Map each given name to a different name of the same script and gender.

    Each group is sorted by HMAC under ``key`` and rotated by one, forming a single cycle.
    """
    mapping = {}
    for names in GIVEN_NAMES.values():
        cycle = sorted(
            names,
            key=lambda name: hmac.digest(key.encode(), name.encode(), hashlib.sha256),
        )
        mapping.update(zip(cycle, cycle[1:] + cycle[:1]))
    return mapping
