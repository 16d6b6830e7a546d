"""Signatures of licences, permission notices and rights statements.

One rule a line: label, certainty, keyword, expression. Rules nearer the top
go first where two of them match the same words. Expressions are matched with
text in lower case whose words (letters and digits) are joined by one space;
they begin and end at word borders. The keyword must occur in every match.
"""

RULES = r"""
mit             | 1.0 | permission is hereby granted free of charge | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit             | 0.9 | the software is provided as is without warranty | the software is provided as is without warranty of any kind express or implied including but not limited to
mit             | 0.9 | under the mit license     | under the mit license
mit             | 0.9 | mit                       | spdx license identifier mit
mit             | 0.8 | mit licen                 | (?:the )?mit licen[sc]e(?: mit)?
mit             | 0.7 | mit licensed              | mit licensed
mit             | 0.8 | expat licen               | (?:the )?expat licen[sc]e
mit-0           | 0.9 | mit 0                     | (?:spdx license identifier )?mit 0(?: licen[sc]e)?
mit             | 0.8 | opensource org licenses mit | opensource org licenses mit(?: license)?
x11             | 0.8 | x11 licen                 | x11 licen[sc]e
isc             | 1.0 | permission to use copy modify | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
isc             | 0.8 | isc licen                 | isc licen[sc]e
isc             | 0.9 | identifier isc            | spdx license identifier isc
0bsd            | 0.9 | 0bsd                      | 0bsd(?: licen[sc]e)?
0bsd            | 0.8 | zero clause bsd           | zero clause bsd(?: licen[sc]e)?
hpnd            | 0.8 | historical permission notice | historical permission notice and disclaimer
apache-2        | 1.0 | licensed under the apache license | licensed under the apache license version 2 0 the license you may not use this file except in compliance
apache-2        | 0.9 | apache license version 2  | apache license version 2
apache-2        | 0.9 | apache 2 0                | spdx license identifier apache 2 0
apache-2        | 0.8 | apache 2                  | apache 2(?: 0)? licen[sc]ed?
apache-2        | 0.8 | apache licen              | apache licen[sc]e 2(?: 0)?
apache-2        | 0.9 | apache org licenses license 2 | apache org licenses license 2 0
apache-1.1      | 0.9 | apache software license version 1 1 | apache software license version 1 1
apache-1.0      | 0.8 | apache license version 1  | apache license version 1(?: 0)?
apache          | 0.5 | apache software licen     | apache software licen[sc]e
bsd-2-clause    | 0.9 | bsd 2 clause              | (?:spdx license identifier )?bsd 2 clause(?: licen[sc]e)?
bsd-2-clause    | 0.8 | simplified bsd            | simplified bsd licen[sc]e
bsd-2-clause    | 0.8 | freebsd licen             | freebsd licen[sc]e
bsd-2-clause    | 0.8 | clause bsd                | (?:two|2) clause bsd(?: licen[sc]e)?
bsd-3-clause    | 0.9 | bsd 3 clause              | (?:spdx license identifier )?bsd 3 clause(?: licen[sc]e)?
bsd-3-clause    | 1.0 | to endorse or promote products derived | (?:neither the name of|the names? of) .{1,120}? to endorse or promote products derived from this software
bsd-3-clause    | 0.8 | new bsd licen             | new bsd licen[sc]e
bsd-3-clause    | 0.8 | modified bsd licen        | modified bsd licen[sc]e
bsd-3-clause    | 0.8 | 3 clause bsd              | 3 clause bsd(?: licen[sc]e)?
bsd-4-clause    | 0.9 | bsd 4 clause              | bsd 4 clause(?: licen[sc]e)?
bsd-4-clause    | 1.0 | all advertising materials mentioning | all advertising materials mentioning features or use of this software must display
bsd             | 0.8 | redistribution and use in source and binary | redistribution and use in source and binary forms with or without modification are permitted
bsd             | 0.5 | bsd                       | bsd (?:style )?licen[sc]ed?
bsd             | 0.5 | bsd style licen           | bsd style licen[sc]e
agpl-3.0        | 0.9 | affero general public license | gnu affero general public license(?: as published by the free software foundation)?(?: either)?(?: version 3)?
agpl-3.0        | 0.9 | agpl 3 0                  | agpl 3 0(?: only| or later)?
agpl-3.0        | 0.7 | agpl                      | agpl ?v?3?
lgpl-2.1        | 0.9 | lesser general public license | (?:gnu )?lesser general public license (?:as published by the free software foundation (?:either )?)?version 2 1
lgpl-3.0        | 0.9 | lesser general public license | (?:gnu )?lesser general public license (?:as published by the free software foundation (?:either )?)?version 3
lgpl-2.0        | 0.9 | library general public license | (?:gnu )?library general public license(?: version 2)?
lgpl-2.1        | 0.9 | lgpl 2 1                  | lgpl 2 1(?: only| or later)?
lgpl-2.0        | 0.9 | lgpl 2 0                  | lgpl 2 0(?: only| or later)?
lgpl-3.0        | 0.9 | lgpl 3 0                  | lgpl 3 0(?: only| or later)?
lgpl-3.0        | 0.8 | lgplv3                    | lgplv3
lgpl-2.1        | 0.8 | lgplv2                    | lgplv2(?: 1)?
lgpl            | 0.6 | lesser general public license | (?:gnu )?lesser general public license
lgpl            | 0.5 | lgpl                      | lgpl(?: licen[sc]ed?)?
gpl-3.0         | 1.0 | general public license    | gnu general public license as published by the free software foundation either version 3
gpl-2.0         | 1.0 | general public license    | gnu general public license as published by the free software foundation either version 2
gpl-3.0         | 0.9 | general public license    | (?:gnu )?general public license (?:version |v )?3(?: 0)?
gpl-2.0         | 0.9 | general public license    | (?:gnu )?general public license (?:version |v )?2(?: 0)?
gpl-1.0         | 0.9 | general public license    | (?:gnu )?general public license (?:version |v )1(?: 0)?
gpl-3.0         | 0.9 | gpl 3 0                   | gpl 3 0(?: only| or later)?
gpl-2.0         | 0.9 | gpl 2 0                   | gpl 2 0(?: only| or later)?
gpl-3.0         | 0.8 | gplv3                     | (?:gnu )?gplv3
gpl-2.0         | 0.8 | gplv2                     | (?:gnu )?gplv2
gpl-3.0         | 0.8 | gpl version 3             | gpl version 3
gpl-2.0         | 0.8 | gpl version 2             | gpl version 2
gpl             | 0.6 | general public license    | (?:gnu )?general public license
gpl             | 0.5 | gnu gpl                   | gnu gpl
gpl             | 0.5 | under the gpl             | under the gpl
gpl             | 0.5 | gpl compatible            | gpl compatible
gpl-classpath   | 0.9 | classpath exception       | (?:with )?classpath exception(?: 2 0)?
gpl-linking     | 0.9 | gcc runtime library exception | gcc runtime library exception
gfdl-1.3        | 0.9 | free documentation license | gnu free documentation license version 1 3
gfdl-1.2        | 0.9 | free documentation license | gnu free documentation license version 1 2
gfdl            | 0.7 | free documentation license | (?:gnu )?free documentation license
gfdl            | 0.6 | gfdl                      | gfdl
mpl-2.0         | 1.0 | subject to the terms of the mozilla | this source code form is subject to the terms of the mozilla public license v 2 0
mpl-2.0         | 0.9 | mozilla public license    | mozilla public license (?:version |v )?2(?: 0)?
mpl-1.1         | 0.9 | mozilla public license    | mozilla public license (?:version |v )?1 1
mpl-1.0         | 0.9 | mozilla public license    | mozilla public license (?:version |v )?1 0
mpl-2.0         | 0.9 | mpl 2 0                   | mpl 2 0
mpl-1.1         | 0.9 | mpl 1 1                   | mpl 1 1
mpl             | 0.6 | mozilla public license    | mozilla public license
epl-2.0         | 0.9 | eclipse public license    | eclipse public license (?:version |v )?2(?: 0)?
epl-1.0         | 0.9 | eclipse public license    | eclipse public license (?:version |v )?1(?: 0)?
epl-2.0         | 0.9 | epl 2 0                   | epl 2 0
epl-1.0         | 0.9 | epl 1 0                   | epl 1 0
epl             | 0.6 | eclipse public license    | eclipse public license
edl-1.0         | 0.9 | eclipse distribution license | eclipse distribution license(?: version 1 0)?
cddl-1.1        | 0.9 | cddl 1 1                  | cddl 1 1
cddl-1.0        | 0.9 | cddl 1 0                  | cddl 1 0
cddl            | 0.8 | common development and distribution license | common development and distribution license
cpl-1.0         | 0.8 | common public license     | common public license(?: version)?(?: 1 0)?
cpal-1.0        | 0.8 | common public attribution license | common public attribution license
ipl-1.0         | 0.8 | ibm public license        | ibm public license
eupl-1.2        | 0.9 | european union public licen | european union public licen[sc]e (?:version |v )?1 2
eupl            | 0.7 | european union public licen | european union public licen[sc]e
eupl            | 0.7 | eupl                      | eupl(?: 1 [012])?
osl-3.0         | 0.9 | open software license     | open software license(?: version)? 3 0
osl             | 0.6 | open software license     | open software license
afl-3.0         | 0.9 | academic free license     | academic free license(?: version)? 3 0
afl             | 0.7 | academic free license     | academic free license
artistic-2.0    | 0.9 | artistic license          | artistic license 2 0
artistic-1.0    | 0.9 | artistic license          | artistic license 1 0
artistic        | 0.6 | artistic license          | (?:the )?artistic license
perl            | 0.8 | same terms as perl        | under the same terms as perl(?: itself)?
zlib            | 1.0 | altered source versions   | altered source versions must be plainly marked as such
zlib            | 0.8 | zlib licen                | zlib licen[sc]e
zlib            | 0.8 | zlib libpng               | zlib libpng licen[sc]e
libpng          | 0.8 | libpng licen              | libpng licen[sc]e
boost-1.0       | 0.9 | boost software license    | boost software license(?: version)?(?: 1 0)?
boost-1.0       | 0.9 | bsl 1 0                   | bsl 1 0
busl-1.1        | 0.9 | business source license   | business source license(?: 1 1)?
busl-1.1        | 0.9 | busl 1 1                  | busl 1 1
elastic-2.0     | 0.9 | elastic license           | elastic license(?: 2 0)?
sspl-1.0        | 0.9 | server side public license | server side public license(?: v ?1)?
sspl-1.0        | 0.8 | sspl                      | sspl(?: 1 0)?
commons-clause  | 0.9 | commons clause            | commons clause(?: license condition)?
polyform        | 0.8 | polyform                  | polyform (?:noncommercial|small business|shield|strict|perimeter)(?: license)?
unlicense       | 1.0 | free and unencumbered software | this is free and unencumbered software released into the public domain
unlicense       | 0.8 | unlicense                 | (?:the )?unlicense
wtfpl           | 0.9 | do what the               | do what the \S+ you want to public license
wtfpl           | 0.9 | wtfpl                     | wtfpl
beerware        | 0.8 | beer ware                 | (?:the )?beer ware license
beerware        | 0.8 | beerware                  | beerware
python-2.0      | 0.9 | python software foundation license | python software foundation license(?: version 2)?
python-2.0      | 0.8 | psf licen                 | psf licen[sc]e
ruby            | 0.8 | ruby s license            | ruby s license
ruby            | 0.8 | ruby license              | ruby license
php-3.01        | 0.9 | php license               | php license(?: version)?(?: 3 0(?:1)?)?
postgresql      | 0.9 | postgresql licen          | postgresql licen[sc]e
openssl         | 0.9 | openssl licen             | openssl licen[sc]e
openldap        | 0.9 | openldap public license   | openldap public license
ncsa            | 0.9 | illinois ncsa             | university of illinois ncsa open source license
w3c             | 0.8 | w3c software              | w3c software(?: and document)?(?: notice and)? license
unicode-dfs     | 0.8 | unicode license           | unicode license(?: agreement)?
icu             | 0.8 | icu license               | icu license
curl            | 0.8 | curl license              | curl license
sleepycat       | 0.8 | sleepycat                 | sleepycat license
upl-1.0         | 0.9 | universal permissive license | universal permissive license(?: v ?1 0)?
ms-pl           | 0.9 | microsoft public license  | microsoft public license
ms-pl           | 0.8 | ms pl                     | ms pl
ms-rl           | 0.9 | microsoft reciprocal license | microsoft reciprocal license
nvidia-sla      | 0.8 | nvidia software license   | nvidia software license agreement
json            | 1.0 | be used for good not evil | the software shall be used for good not evil
lppl-1.3c       | 0.9 | latex project public license | latex project public license(?: version)?(?: 1 3c?)?
ofl-1.1         | 0.9 | open font license         | (?:sil )?open font license(?: version)?(?: 1 1)?
ofl-1.1         | 0.8 | ofl 1 1                   | ofl 1 1
ubuntu-font     | 0.9 | ubuntu font licence       | ubuntu font licence(?: version)?(?: 1 0)?
bitstream-vera  | 0.8 | bitstream vera            | bitstream vera fonts? copyright
cc0-1.0         | 0.9 | cc0                       | cc0(?: 1 0)?(?: universal)?
cc0-1.0         | 0.9 | public domain dedication  | creative commons public domain dedication
cc-by-nc-nd     | 0.9 | cc by nc nd               | cc by nc nd(?: [1234] [05])?
cc-by-nc-sa     | 0.9 | cc by nc sa               | cc by nc sa(?: [1234] [05])?
cc-by-nc        | 0.9 | cc by nc                  | cc by nc
cc-by-nd        | 0.9 | cc by nd                  | cc by nd(?: [1234] [05])?
cc-by-sa        | 0.9 | cc by sa                  | cc by sa(?: [1234] [05])?
cc-by           | 0.8 | cc by                     | cc by(?: [1234] [05])?
cc-by-nc-nd     | 0.9 | attribution noncommercial no | creative commons attribution noncommercial no ?deriv(?:ative)?s(?: works)?
cc-by-nc-nd     | 0.9 | attribution non commercial no | creative commons attribution non commercial no ?deriv(?:ative)?s(?: works)?
cc-by-nc-sa     | 0.9 | attribution noncommercial share | creative commons attribution noncommercial share ?alike
cc-by-nc-sa     | 0.9 | attribution non commercial share | creative commons attribution non commercial share ?alike
cc-by-nc        | 0.9 | attribution noncommercial | creative commons attribution noncommercial
cc-by-nc        | 0.9 | attribution non commercial | creative commons attribution non commercial
cc-by-nd        | 0.9 | attribution no deriv      | creative commons attribution no deriv(?:ative)?s(?: works)?
cc-by-nd        | 0.9 | attribution noderiv       | creative commons attribution noderiv(?:ative)?s
cc-by-sa        | 0.9 | attribution share         | creative commons attribution share ?alike
cc-by           | 0.8 | commons attribution       | creative commons attribution
cc-by-nc-nd     | 0.9 | licenses by nc nd         | creativecommons org licenses by nc nd
cc-by-nc-sa     | 0.9 | licenses by nc sa         | creativecommons org licenses by nc sa
cc-by-nc        | 0.9 | licenses by nc            | creativecommons org licenses by nc
cc-by-nd        | 0.9 | licenses by nd            | creativecommons org licenses by nd
cc-by-sa        | 0.9 | licenses by sa            | creativecommons org licenses by sa
cc-by           | 0.9 | licenses by               | creativecommons org licenses by
cc0-1.0         | 0.9 | publicdomain zero         | creativecommons org publicdomain zero
cc-pdm          | 0.8 | publicdomain mark         | creativecommons org publicdomain mark
cc              | 0.4 | creative commons          | (?:under a )?creative commons licen[sc]e
odbl-1.0        | 0.9 | open database license     | (?:odc )?open database license
odbl-1.0        | 0.8 | odbl                      | odbl(?: 1 0)?
odc-by          | 0.9 | open data commons attribution | open data commons attribution license
pddl-1.0        | 0.9 | public domain dedication and license | public domain dedication and license
cdla-permissive | 0.9 | community data license agreement permissive | community data license agreement permissive
cdla-sharing    | 0.9 | community data license agreement sharing | community data license agreement sharing
ogl-uk-3.0      | 0.9 | open government licence   | open government licence(?: v ?3(?: 0)?)?
etalab-2.0      | 0.9 | licence ouverte           | licence ouverte(?: open licence)?
dl-de-by-2.0    | 0.8 | datenlizenz deutschland   | datenlizenz deutschland(?: namensnennung)?
cecill          | 0.8 | cecill                    | cecill(?: [bc])?(?: licen[sc]e)?
mulan-psl       | 0.8 | mulan                     | mulan (?:psl|permissive software license)(?: v ?2)?
openrail        | 0.8 | openrail                  | (?:creativeml |bigscience )?openrail(?: m)?(?: license)?
openrail        | 0.8 | responsible ai licen      | responsible ai licen[sc]es?
public-domain   | 0.7 | released into the public domain | released into the public domain
public-domain   | 0.7 | placed in the public domain | placed in the public domain
public-domain   | 0.7 | dedicated to the public domain | dedicated to the public domain
public-domain   | 0.4 | in the public domain      | (?:is|are) in the public domain
us-government   | 0.7 | work of the united states government | work of the united states government
proprietary     | 0.9 | proprietary and confidential | proprietary and confidential
proprietary     | 0.8 | unauthorized copying      | unauthorized copying of (?:this|these) files?
proprietary     | 0.8 | may not be reproduced     | may not be reproduced(?: or transmitted| or distributed)? (?:in any form|without)
proprietary     | 0.7 | no part of this           | no part of this (?:publication|book|work|document) may be
proprietary     | 0.7 | for internal use only     | for internal use only
proprietary     | 0.6 | all rights reserved       | all rights reserved
proprietary     | 0.6 | alle rechte vorbehalten   | alle rechte vorbehalten
proprietary     | 0.6 | todos los derechos reservados | todos los derechos reservados
proprietary     | 0.6 | tous droits réservés      | tous droits réservés
eula            | 0.7 | end user license agreement | end user license agreement
eula            | 0.7 | end user licence agreement | end user licence agreement
non-commercial  | 0.6 | for non commercial use    | for non commercial use only
non-commercial  | 0.6 | for noncommercial use     | for noncommercial use only
non-commercial  | 0.6 | for research purposes only | for research purposes only
non-commercial  | 0.6 | for personal use only     | for personal use only
no-training     | 0.8 | may not be used to train  | may not be used to train
no-training     | 0.8 | text and data mining      | (?:reserves?|reserved|prohibits?|prohibited) (?:\S+ ){0,8}text and data mining
"""
