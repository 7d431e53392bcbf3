"""Regular expressions (Java syntax) and word lists used by the triage filters.

Every pattern is applied with ``rlike``, which searches anywhere in the value.
``(?i)`` in Java folds ASCII letters only, which is the case rule the jobs
need; ``\\z`` anchors at the very end of the value (``$`` would also accept a
final line break).
"""

from __future__ import annotations

# Extensions of interest to the default timeline filter (52 entries, as text).
DEFAULT_EXTENSIONS = (
    "aif avi axd axhs axms axps axs bat bmp class cp cpp cs css dll doc docx eps exe gif jar java "
    "jpeg jpg mdb mov pdf php php3 php4 pl pm png ppt ps1 psd psd1 psm1 py qt rar rb sh swf sys tar "
    "vb vbs wav xls yaws zip"
).split()

# Event types kept by the default filter, compared exactly.
DEFAULT_ENTRY_TYPES = ("File Modified", "MFT Entry")

# Executables, libraries, drivers and archives.
CORE_EXTENSIONS = ("exe", "dll", "rar", "sys", "jar")

ENDS_WITH_EXE = r"(?i)\.exe\z"

# A trusted location: "program<ws>files" or "system32" with text before it
# and text between it and the final ".exe", that is the value matches
# (?is)^.+(program\sfiles|system32).+\.exe\z.  That form backtracks on long
# paths, so it is applied as "ends in .exe" plus a search for the word with
# at least one character before it and five after it (one, then ".exe").
TRUSTED_WORD = r"(?is).(?:program\sfiles|system32).{5}"

CREATION_ENTRY_TYPE = r"(?i)(create|entry)\z"

COMPILER_PATH = r"(?i)compiler"


def ends_with_extension(extensions) -> str:
    """Pattern for a value ending in a dot and one of ``extensions`` (ASCII case ignored)."""
    return r"(?i)\.(" + "|".join(extensions) + r")\z"
