"""Default license names and standard notices used for license detection."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A reference text whose `label` is assigned when at least `min_coverage` of its words appear in order.

    With a coverage of 1, the words must also be consecutive. Templates in the same `family` have nearly identical
    wording, so only the best of their overlapping matches is kept.
    """

    label: str
    text: str
    min_coverage: float = 1.0
    family: str | None = None


# These three license names are also reported separately.
BASE_PHRASES = (
    Template("mit", "MIT License"),
    Template("apache", "Apache License"),
    Template("gpl", "General Public License"),
)

# Additional license names and abbreviations, as written by their publishers.
PHRASES = (
    Template("agpl", "Affero General Public License"),
    Template("lgpl", "Lesser General Public License"),
    Template("bsd", "BSD License"),
    Template("epl", "Eclipse Public License"),
    Template("isc", "ISC License"),
    Template("mpl", "Mozilla Public License"),
    Template("cc0", "CC0 1.0"),
    Template("cc-by", "CC BY 4.0"),
    Template("cc-by", "Creative Commons Attribution 4.0"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("all-rights-reserved", "All rights reserved"),
)

# The opening sentences of each public license's standard notice.
NOTICES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
        min_coverage=0.6,
    ),
    Template(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        min_coverage=0.6,
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        min_coverage=0.6,
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        min_coverage=0.6,
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
        min_coverage=0.6,
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software",
        min_coverage=0.6,
    ),
    *(
        Template(
            label,
            "is free software: you can redistribute it and/or modify it under the terms of the GNU "
            f"{variant}General Public License as published by the Free Software Foundation",
            min_coverage=0.6,
            family="gnu",
        )
        for label, variant in (("gpl", ""), ("lgpl", "Lesser "), ("agpl", "Affero "))
    ),
)

TEMPLATES = BASE_PHRASES + PHRASES + NOTICES
