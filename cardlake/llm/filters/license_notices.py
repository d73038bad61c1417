"""Training data for the license classifier: license names, standard notices and hard negatives."""

from __future__ import annotations

# Common names for each license family, as in "released under ...".
_NAMES = {
    "agpl": ["the GNU Affero General Public License", "the GNU AGPL", "the AGPLv3"],
    "apache": [
        "the Apache License, Version 2.0",
        "the Apache 2.0 License",
        "the Apache Software License",
    ],
    "bsd": [
        "the BSD License",
        "the 3-Clause BSD License",
        "the BSD 2-Clause License",
        "a BSD-style license",
    ],
    "cc-by": [
        "CC BY 4.0",
        "CC BY 3.0",
        "a Creative Commons Attribution 4.0 International License",
    ],
    "cc-by-nc": [
        "CC BY-NC 4.0",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "a Creative Commons Attribution-NonCommercial",
    ],
    "cc-by-nd": [
        "CC BY-ND 4.0",
        "CC BY-ND",
        "a Creative Commons Attribution-NoDerivatives",
    ],
    "cc-by-sa": [
        "CC BY-SA 4.0",
        "CC BY-SA",
        "a Creative Commons Attribution-ShareAlike",
    ],
    "gpl": ["the GNU General Public License", "the GNU GPL", "the GPLv2", "the GPLv3"],
    "lgpl": [
        "the GNU Lesser General Public License",
        "the GNU Library General Public License",
        "the GNU LGPL",
    ],
    "mit": ["the MIT License", "the MIT Licence", "the Expat License"],
    "mpl": ["the Mozilla Public License", "the MPL 2.0"],
    "public-domain": ["CC0 1.0", "the Unlicense"],
}

# Header fields that declare a license, and the SPDX identifiers for each family.
_FIELDS = ("SPDX-License-Identifier", "License")
_IDENTIFIERS = {
    "agpl": ["AGPL-3.0"],
    "apache": ["Apache-2.0"],
    "bsd": ["BSD-2-Clause", "BSD-3-Clause"],
    "cc-by": ["CC-BY-4.0"],
    "cc-by-nc": ["CC-BY-NC-4.0"],
    "cc-by-nd": ["CC-BY-ND-4.0"],
    "cc-by-sa": ["CC-BY-SA-4.0"],
    "gpl": ["GPL-2.0", "GPL-3.0"],
    "lgpl": ["LGPL-2.1", "LGPL-3.0"],
    "mit": ["MIT"],
    "mpl": ["MPL-2.0"],
    "public-domain": ["CC0-1.0", "Unlicense"],
}

# Sentences from license texts and notices that don't mention the license by name.
_SENTENCES = {
    "apache": [
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met"
    ],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files"
    ],
    "proprietary": [
        "All rights reserved",
        "No part of this publication may be reproduced",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain",
        "dedicated to the public domain",
        "released into the public domain",
    ],
}

# Boilerplate that surrounds a notice but doesn't identify its license family.
NOTICE_PREFIXES = [
    "Licensed",
    "Released",
    "Distributed",
    "This work is licensed",
    "Text is available",
    "This project is made available",
    "Copyright (c) 2020 The Authors.",
    "This program is free software: you can redistribute it and/or modify it",
]
NOTICE_SUFFIXES = [
    "version 2",
    "version 3",
    "4.0 International License",
    "See the file LICENSE for details.",
    "you may not use this file except in compliance with the License.",
    "as published by the Free Software Foundation, either version 3 of the License, or any later version.",
]

# Sentences that share vocabulary with license notices but don't grant a known license.
HARD_NEGATIVES = [
    "She studied at MIT and holds a license to practise.",
    "The Apache server was restarted with version 2.0 of the software.",
    "The library is open to the general public.",
    "All seats in the front row are reserved.",
    "All people have equal rights under the law.",
    "The cab is licensed under the terms of the road traffic act.",
    "The prisoner was released under the new amnesty.",
    "The GNU compiler runs on BSD and on Linux.",
    "Mozilla released a public preview of version 4.0.",
    "Permission is granted to any person who asks for a copy.",
    "The domain was sold to the public by its owner.",
    "Creative work thrives in the commons, with or without attribution.",
    "This work is licensed under a separate commercial agreement.",
    "Licensed under the Example Community License, Version 1.0.",
]


def templates() -> dict[str, list[str]]:
    """Return the notice templates for each license family."""
    return {
        family: [
            *(
                f"{prefix} {name}"
                for name in _NAMES.get(family, ())
                for prefix in ("under", "the terms of")
            ),
            *(
                f"{field}: {identifier}"
                for identifier in _IDENTIFIERS.get(family, ())
                for field in _FIELDS
            ),
            *_SENTENCES.get(family, ()),
        ]
        for family in sorted({*_NAMES, *_SENTENCES})
    }
