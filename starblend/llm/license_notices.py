"""Common license notices, used as training data and match templates by the license scanner."""

# License names and aliases, by family.
LICENSE_NAMES = {
    "MIT": ("MIT License", "MIT licence", "Expat License"),
    "Apache": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 license",
    ),
    "BSD": (
        "BSD License",
        "BSD 3-Clause License",
        "BSD 2-Clause License",
        "New BSD License",
    ),
    "GPL": (
        "GNU General Public License",
        "GNU General Public License, version 3",
        "GNU General Public License, version 2",
        "GNU GPL",
        "GPLv3",
        "GPLv2",
    ),
    "LGPL": (
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "LGPL",
    ),
    "AGPL": ("GNU Affero General Public License", "GNU AGPL", "AGPLv3"),
    "MPL": ("Mozilla Public License, v. 2.0", "Mozilla Public License", "MPL 2.0"),
    "CC-BY": (
        "Creative Commons Attribution 4.0 International License",
        "CC BY 4.0",
        "CC BY 3.0",
    ),
    "CC-BY-SA": (
        "Creative Commons Attribution-ShareAlike 4.0 International License",
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
    ),
    "CC-BY-NC": (
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "Creative Commons Attribution-NonCommercial-ShareAlike License",
        "CC BY-NC 4.0",
        "CC BY-NC 3.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
    ),
    "CC-BY-ND": (
        "Creative Commons Attribution-NoDerivatives 4.0 License",
        "CC BY-ND 4.0",
    ),
    "Public-Domain": ("CC0 1.0 Universal", "Creative Commons Zero", "Unlicense"),
}

# Declaration sentences with a placeholder for any license name.
DECLARATION_TEMPLATES = (
    "Licensed under the {}.",
    "Licensed under {}.",
    "Released under the {}.",
    "This work is licensed under a {}.",
    "Distributed under the terms of the {}.",
    "Text is available under the {}.",
    "License: {}",
)

# SPDX tags and the opening of the standard notice or license text, by family.
STANDARD_NOTICES = {
    "MIT": (
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    "Apache": (
        "SPDX-License-Identifier: Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License.",
    ),
    "BSD": (
        "SPDX-License-Identifier: BSD-3-Clause",
        "SPDX-License-Identifier: BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    "GPL": (
        "SPDX-License-Identifier: GPL-3.0",
        "SPDX-License-Identifier: GPL-2.0",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    "LGPL": (
        "SPDX-License-Identifier: LGPL-3.0",
        "SPDX-License-Identifier: LGPL-2.1",
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation",
    ),
    "AGPL": (
        "SPDX-License-Identifier: AGPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Affero General Public License as published by the Free Software Foundation",
    ),
    "MPL": (
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "Public-Domain": (
        "SPDX-License-Identifier: CC0-1.0",
        "This is free and unencumbered software released into the public domain.",
        "This work is in the public domain.",
        "Dedicated to the public domain.",
    ),
    "Proprietary": (
        "All rights reserved.",
        "Copyright the authors. All rights reserved.",
        "No part of this publication may be reproduced without prior written permission.",
        "Unauthorized copying of this file is strictly prohibited.",
    ),
}

# Synthetic names that keep the classifier from relying on the surrounding declaration sentence.
UNKNOWN_LICENSE_NAMES = (
    "Example Community License",
    "Harbour Public License, version 2",
    "Meadow License 1.0",
    "terms of the agreement",
    "laws of the state",
    "supervision of a doctor",
)

# Synthetic sentences that share vocabulary with notices but do not declare a license.
HARD_NEGATIVES = (
    "She renewed her driving license last week.",
    "He studied at MIT and works at a public library.",
    "The Apache web server was updated to version 2.0.",
    "All seats are reserved for members.",
    "Human rights belong to all.",
    "The park is open to the general public free of charge.",
    "This work is a creative study of the commons.",
    "Version 4.0 was released under a new name.",
    "The domain is public and the software is free.",
)


def templates() -> dict[str, tuple[str, ...]]:
    """Return all known notices, keyed by license family."""
    declarations = {
        family: tuple(
            template.format(name)
            for name in names
            for template in DECLARATION_TEMPLATES
        )
        for family, names in LICENSE_NAMES.items()
    }
    families = declarations | STANDARD_NOTICES
    return {
        name: declarations.get(name, ()) + STANDARD_NOTICES.get(name, ())
        for name in families
    }


def build_negative_examples() -> tuple[str, ...]:
    """Return texts that resemble notices but belong to no known license family."""
    declarations = (
        template.format(name)
        for name in UNKNOWN_LICENSE_NAMES
        for template in DECLARATION_TEMPLATES
    )
    return (*declarations, *HARD_NEGATIVES)
