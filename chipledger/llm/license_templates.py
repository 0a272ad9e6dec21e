"""Default license names and standard notices for the license scan."""

from typing import NamedTuple


class Template(NamedTuple):
    """The reference text for a license `label`, and the minimum similarity needed to match it.

    `base` marks the few plain license names whose individual occurrences are counted in reports.
    """

    label: str
    wording: str
    min_similarity: float = 1.0
    base: bool = False


BASE_NAMES = (
    Template("mit", "MIT License", base=True),
    Template("apache", "Apache License", base=True),
    Template("gpl", "General Public License", base=True),
)

OTHER_NAMES = (
    Template("agpl", "Affero General Public License"),
    Template("lgpl", "Lesser General Public License"),
    Template("mpl", "Mozilla Public License"),
    Template("bsd", "BSD License"),
    Template("cc-by", "CC BY 4.0"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc0", "CC0 1.0"),
    Template("rights-reserved", "All rights reserved"),
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template("apache", "SPDX-License-Identifier: Apache"),
    Template("gpl", "SPDX-License-Identifier: GPL"),
    Template("bsd", "SPDX-License-Identifier: BSD"),
)

# The opening of the notice that each license asks its users to include.
_NOTICES = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
    "apache": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License""",
    "gpl": """This program is free software: you can redistribute it and/or modify it under the
        terms of the GNU General Public License as published by the Free Software Foundation""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies""",
    "mpl": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
        If a copy of the MPL was not distributed with this file, You can obtain one""",
    "unlicense": """This is free and unencumbered software released into the public domain. Anyone
        is free to copy, modify, publish, use, compile, sell, or distribute this software""",
}
NOTICES = tuple(Template(label, wording, 0.7) for label, wording in _NOTICES.items())

TEMPLATES = (*BASE_NAMES, *OTHER_NAMES, *NOTICES)
