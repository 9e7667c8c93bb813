"""Text templates for detecting public licence names and notices."""

from itertools import product
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Licence text and its label. ``exact`` templates must match word for word; others allow fuzzy matches.

    When matches with different labels overlap, only the best is kept. ``always`` templates are reported regardless.
    """

    label: str
    text: str
    exact: bool = False
    always: bool = False


# The names of the four most common licence families.
BASE_PHRASES = (
    LicenseTemplate("gpl", "GNU General Public License", exact=True, always=True),
    LicenseTemplate("apache", "Apache License", exact=True, always=True),
    LicenseTemplate("cc-by", "CC BY", exact=True, always=True),
    LicenseTemplate("mit", "MIT License", exact=True, always=True),
)

# The names of the GNU licences, which share one notice.
_GNU_NAMES = (
    ("gpl", "GNU General Public License"),
    ("lgpl", "GNU Lesser General Public License"),
    ("lgpl", "GNU Library General Public License"),
    ("agpl", "GNU Affero General Public License"),
)
_GNU_NOTICE = (
    "under the terms of the {} as published by the Free Software Foundation, either version 3 of the License, "
    "or (at your option) any later version"
)

# Spelling variants of the Creative Commons restrictions, and their valid combinations.
_CC_SPELLINGS = {
    "nc": ("NonCommercial", "Non-Commercial"),
    "nd": ("NoDerivatives", "NoDerivs", "No Derivatives", "No Derivative Works"),
    "sa": ("ShareAlike", "Share Alike"),
}
_CC_LABELS = ("cc-by-nc", "cc-by-nd", "cc-by-sa", "cc-by-nc-nd", "cc-by-nc-sa")

# Additional licence names, and the standard notices published by the licence stewards.
NOTICES = (
    *(LicenseTemplate(label, name, exact=True) for label, name in _GNU_NAMES[1:]),
    *(LicenseTemplate(label, _GNU_NOTICE.format(name)) for label, name in _GNU_NAMES),
    LicenseTemplate("mpl", "Mozilla Public License", exact=True),
    LicenseTemplate("cc-by", "Creative Commons Attribution", exact=True),
    *(LicenseTemplate(label, label, exact=True) for label in _CC_LABELS),
    *(
        LicenseTemplate(
            label, "-".join(["Creative Commons Attribution", *spellings]), exact=True
        )
        for label in _CC_LABELS
        for spellings in product(*map(_CC_SPELLINGS.get, label.split("-")[2:]))
    ),
    LicenseTemplate("cc0", "CC0 1.0 Universal", exact=True),
    LicenseTemplate("all-rights-reserved", "All rights reserved", exact=True),
    LicenseTemplate(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software",
    ),
)
