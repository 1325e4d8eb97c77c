"""Phrases and notice templates used to detect common licenses."""

# License names, matched as exact word sequences, mapped to their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# (label, template) pairs. Each template is a sentence from the license text or its standard notice.
# Words in double braces are required, as they distinguish licenses with otherwise similar wording.
NOTICES = (
    (
        "agpl",
        "you can redistribute it and/or modify it under the terms of the GNU {{Affero}} General"
        " Public License as published by the Free Software Foundation",
    ),
    ("all-rights-reserved", "All rights reserved"),
    ("apache", "Licensed under the {{Apache}} License, Version 2.0"),
    (
        "apache",
        "Licensed to the {{Apache}} Software Foundation (ASF) under one or more contributor",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    ("cc-by", "licensed under a Creative Commons {{Attribution}} License"),
    ("cc-by-nc", "licensed under {{CC BY-NC}}"),
    (
        "cc-by-nc",
        "licensed under a Creative Commons Attribution-{{NonCommercial}} License",
    ),
    ("cc-by-nc-nd", "licensed under {{CC BY-NC-ND}}"),
    (
        "cc-by-nc-nd",
        "licensed under a Creative Commons Attribution-{{NonCommercial-NoDerivatives}} License",
    ),
    ("cc-by-nc-sa", "licensed under {{CC BY-NC-SA}}"),
    (
        "cc-by-nc-sa",
        "licensed under a Creative Commons Attribution-{{NonCommercial-ShareAlike}} License",
    ),
    ("cc-by-nd", "licensed under {{CC BY-ND}}"),
    (
        "cc-by-nd",
        "licensed under a Creative Commons Attribution-{{NoDerivatives}} License",
    ),
    ("cc-by-sa", "licensed under {{CC BY-SA}}"),
    (
        "cc-by-sa",
        "licensed under a Creative Commons Attribution-{{ShareAlike}} License",
    ),
    ("cc0", "has waived all copyright and related or neighboring rights to this work"),
    ("epl", "made available under the terms of the {{Eclipse}} Public License"),
    (
        "gfdl",
        "Permission is granted to copy, distribute and/or modify this document under the terms of"
        " the GNU {{Free Documentation}} License",
    ),
    (
        "gpl",
        "you can redistribute it and/or modify it under the terms of the {{GNU General}} Public"
        " License as published by the Free Software Foundation",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    (
        "lgpl",
        "you can redistribute it and/or modify it under the terms of the GNU {{Lesser}} General"
        " Public License as published by the Free Software Foundation",
    ),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files, to deal in the Software without restriction",
    ),
    ("mpl", "Licensed under the {{Mozilla}} Public License"),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the {{Mozilla}} Public License",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    (
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial"
        " applications, and to alter it and redistribute it freely",
    ),
)
