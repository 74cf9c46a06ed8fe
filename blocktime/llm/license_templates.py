"""Templates for licence phrases and notices, using their official wording."""

from typing import NamedTuple


class Template(NamedTuple):
    """A labelled licence text. `exact` templates must match word for word; others allow fuzzy matches."""

    label: str
    text: str
    exact: bool = False


PHRASES = (
    Template("cc-by", "CC BY", exact=True),
    Template("gpl", "General Public License", exact=True),
    Template("reserved", "All rights reserved", exact=True),
)

NOTICES = (
    Template("agpl", "GNU Affero General Public License", exact=True),
    Template("lgpl", "GNU Lesser General Public License", exact=True),
    Template("gpl-2.0", "GNU General Public License, version 2", exact=True),
    Template("gpl-3.0", "GNU General Public License, version 3", exact=True),
    Template("cc-by-nc", "CC BY-NC", exact=True),
    Template("cc-by-nd", "CC BY-ND", exact=True),
    Template("cc-by-sa", "CC BY-SA", exact=True),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial", exact=True),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives", exact=True),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike", exact=True),
    Template("cc-by-4.0", "Creative Commons Attribution 4.0", exact=True),
    Template("cc0", "CC0 1.0 Universal", exact=True),
    Template("mit", "under the MIT License", exact=True),
    Template("mit", "SPDX-License-Identifier: MIT", exact=True),
    Template("apache-2.0", "SPDX-License-Identifier: Apache-2.0", exact=True),
    Template("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    Template(
        "apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    Template(
        "gnu-notice",
        "is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation",
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

TEMPLATES = PHRASES + NOTICES
