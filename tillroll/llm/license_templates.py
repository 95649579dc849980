"""Text templates used for license detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A license text to search for and the label assigned to its matches.

    An ``exact`` template must match word for word. Others allow edits, except to the words or word
    pairs in ``required`` that distinguish them from similar licenses, such as a version number.
    """

    label: str
    text: str
    required: tuple[str, ...] = ()
    exact: bool = False


# Short phrases that unambiguously identify a license.
PHRASES = (
    Template("mit", "under the MIT license", exact=True),
    Template("apache-2", "Apache License, Version 2", exact=True),
    Template("cc-by-nc", "CC BY-NC", exact=True),
)

# The titles and standard notices of common public licenses.
NOTICES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify,"
        " merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    Template("mit", "SPDX-License-Identifier: MIT", ("mit",)),
    Template(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License. You may obtain a copy of the License at",
        ("apache",),
    ),
    Template("apache-2", "SPDX-License-Identifier: Apache-2.0", ("apache 2",)),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met: Redistributions of source code"
        " must retain the above copyright notice, this list of conditions and the following"
        " disclaimer.",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies.",
    ),
    Template("gpl-2", "GNU General Public License, version 2", ("gnu general", "2")),
    Template(
        "gpl-2",
        "under the terms of the GNU General Public License as published by the Free Software"
        " Foundation; either version 2 of the License",
        ("gnu general", "2"),
    ),
    Template("gpl-3", "GNU General Public License, version 3", ("gnu general", "3")),
    Template(
        "gpl-3",
        "under the terms of the GNU General Public License as published by the Free Software"
        " Foundation, either version 3 of the License",
        ("gnu general", "3"),
    ),
    Template("lgpl", "GNU Lesser General Public License", ("lesser",)),
    Template("agpl", "GNU Affero General Public License", ("affero",)),
    Template("gfdl", "GNU Free Documentation License", ("gnu", "license")),
    Template("mpl-2", "Mozilla Public License, version 2.0", ("mozilla", "2")),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ("mozilla", "2"),
    ),
    Template("cc-by", "CC BY 4.0", ("cc", "4")),
    Template(
        "cc-by", "Creative Commons Attribution 4.0", ("creative", "attribution 4")
    ),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike", ("sharealike",)),
    Template("cc-by-nd", "CC BY-ND"),
    Template(
        "cc-by-nd", "Creative Commons Attribution-NoDerivatives", ("noderivatives",)
    ),
    Template(
        "cc-by-nc", "Creative Commons Attribution-NonCommercial", ("noncommercial",)
    ),
    Template("cc0", "CC0 1.0 Universal", ("cc0",)),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    Template("all-rights-reserved", "All rights reserved."),
)
