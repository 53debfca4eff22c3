"""Text templates used to identify license families."""

from typing import NamedTuple

UNKNOWN = "unknown"


class LicenseTemplate(NamedTuple):
    family: str
    text: str


# Common license notice formats, with a placeholder for the license name.
_NOTICES = (
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under the terms of {}.",
    "This work is licensed under {}.",
    "The text is available under {}.",
    "Use of this source code is governed by {}.",
)

# License names used in the notices. The UNKNOWN entries are negative examples, so the model learns
# that notice wording alone does not identify a family.
_NAMES = {
    "MIT": (
        "the MIT License",
        "the MIT licence",
        "an MIT-style license",
        "the Expat License",
    ),
    "Apache": (
        "the Apache License, Version 2.0",
        "the Apache 2.0 license",
        "the Apache License",
    ),
    "BSD": (
        "the BSD 3-Clause License",
        "the BSD 2-Clause License",
        "a BSD-style license",
    ),
    "ISC": ("the ISC License",),
    "GPL": (
        "the GNU General Public License, version 3",
        "the GNU General Public License, version 2",
        "the GNU GPL",
        "the GPLv3",
        "the GPLv2",
    ),
    "LGPL": ("the GNU Lesser General Public License, version 3", "the GNU LGPL"),
    "AGPL": ("the GNU Affero General Public License, version 3", "the GNU AGPL"),
    "MPL": ("the Mozilla Public License, v. 2.0", "the MPL 2.0"),
    "CC-BY": (
        "CC BY 4.0",
        "CC BY 3.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA": (
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-NC": (
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-ND": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "public-domain": (
        "CC0 1.0 Universal",
        "the CC0 Public Domain Dedication",
        "the Unlicense",
    ),
    UNKNOWN: (
        "the same license",
        "its own license, version 2.0",
        "a public license, version 3",
    ),
}

# SPDX short identifiers.
_IDENTIFIERS = {
    "MIT": ("MIT",),
    "Apache": ("Apache-2.0",),
    "BSD": ("BSD-2-Clause", "BSD-3-Clause"),
    "ISC": ("ISC",),
    "GPL": ("GPL-2.0-only", "GPL-3.0-or-later"),
    "LGPL": ("LGPL-2.1-only", "LGPL-3.0-or-later"),
    "AGPL": ("AGPL-3.0-only", "AGPL-3.0-or-later"),
    "MPL": ("MPL-2.0",),
    "CC-BY": ("CC-BY-4.0",),
    "CC-BY-SA": ("CC-BY-SA-4.0",),
    "CC-BY-NC": ("CC-BY-NC-4.0",),
    "CC-BY-ND": ("CC-BY-ND-4.0",),
    "public-domain": ("CC0-1.0", "Unlicense"),
    UNKNOWN: ("NOASSERTION", "LicenseRef-2.0"),
}

_GNU_GRANT = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the"
    " GNU {}General Public License as published by the Free Software Foundation"
)

# Distinctive sentences from license texts and headers, plus similar prose as hard negatives.
_PASSAGES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files",
    ),
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    "GPL": (_GNU_GRANT.format(""),),
    "LGPL": (_GNU_GRANT.format("Lesser "),),
    "AGPL": (_GNU_GRANT.format("Affero "),),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
        "This work is in the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Proprietary and confidential.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced without prior written permission.",
    ),
    UNKNOWN: (
        "You may not drive without a license, and the general public is subject to this law.",
        "Version 2.0 of the software was released, and version 3 is available free of charge.",
        "They studied at MIT and worked on the Apache server, on BSD, GNU and at Mozilla.",
        "All seats are reserved, and human rights are granted to any person.",
        "The commons were a public domain for creative work under international conditions.",
    ),
}

TEMPLATES = (
    *(
        LicenseTemplate(family, notice.format(name))
        for family, names in _NAMES.items()
        for name in names
        for notice in _NOTICES
    ),
    *(
        LicenseTemplate(family, f"SPDX-License-Identifier: {identifier}")
        for family, identifiers in _IDENTIFIERS.items()
        for identifier in identifiers
    ),
    *(
        LicenseTemplate(family, text)
        for family, texts in _PASSAGES.items()
        for text in texts
    ),
)
