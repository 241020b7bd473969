"""Title and notice templates for detecting common licenses."""

from typing import NamedTuple


class Template(NamedTuple):
    """Text that identifies the license ``label``. Matching ignores case and ASCII punctuation."""

    name: str
    label: str
    text: str


# License titles mapped to their labels.
MAIN_TITLES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
OTHER_TITLES = {
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "isc license": "isc",
    "spdx license identifier mit": "mit",
    "spdx license identifier apache": "apache",
    "spdx license identifier gpl": "gpl",
    "spdx license identifier bsd": "bsd",
    "cc0 1.0": "cc0",
    "cc by 3.0": "cc-by",
    "cc by 4.0": "cc-by",
    "creative commons attribution 4.0": "cc-by",
    "cc by-sa": "cc-by-sa",
    "creative commons attribution-sharealike": "cc-by-sa",
    "cc by-nc": "cc-by-nc",
    "creative commons attribution-noncommercial": "cc-by-nc",
    "cc by-nd": "cc-by-nd",
    "creative commons attribution-noderivatives": "cc-by-nd",
    "all rights reserved": "all-rights-reserved",
}

# Standard notices, using the wording that each license prescribes.
_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {} Public License as published by the Free Software Foundation, either version 3
of the License, or (at your option) any later version."""

NOTICES = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions""",
    "apache": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License at""",
    "gpl": _GNU_NOTICE.format("General"),
    "lgpl": _GNU_NOTICE.format("Lesser General"),
    "agpl": _GNU_NOTICE.format("Affero General"),
    "mpl": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
        If a copy of the MPL was not distributed with this file, You can obtain one at""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: 1. Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following
        disclaimer.""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "unlicense": """This is free and unencumbered software released into the public domain. Anyone
        is free to copy, modify, publish, use, compile, sell, or distribute this software""",
}

TEMPLATES = (
    *(
        Template(title, label, title)
        for title, label in (MAIN_TITLES | OTHER_TITLES).items()
    ),
    *(Template(f"{label} notice", label, text) for label, text in NOTICES.items()),
)
