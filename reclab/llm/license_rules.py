"""Signature rules of licence notices.

One rule per line: the label, then a regular expression over lower-case words with single spaces
between them ("Apache-2.0" reads "apache 2 0"). An expression begins with a plain word, its
keyword: it is only tried where that word stands. Where several rules match the same words, the
first one in this list wins; a match inside a longer one is dropped.
"""

RULES = r"""
apache-2.0      apache license( version)? v? ?2( 0)?
apache-2.0      apache software license( version)? v? ?2( 0)?
apache-2.0      apache 2( 0)?( license| licence)?
apache-2.0      apache public license 2( 0)?
apache-2.0      asl 2 0
apache-2.0      www apache org licenses license 2 0
apache-1.1      apache (software )?license( version)? v? ?1 1
apache-1.0      apache (software )?license( version)? v? ?1 0
apache          apache licen[sc]e
apache          apache software licen[sc]e
mit             mit licen[sc]e
mit             mit x11 licen[sc]e
mit             mit style licen[sc]e
mit             mit expat licen[sc]e
mit             expat licen[sc]e
mit             opensource org licenses mit( license)?( php)?
mit             permission is hereby granted free of charge to any person obtaining a copy
mit             x11 licen[sc]e
mit-0           mit no attribution( licen[sc]e)?
mit-0           mit 0 licen[sc]e
bsd-4-clause    bsd 4 clause( original)?( licen[sc]e)?
bsd-4-clause    original bsd licen[sc]e
bsd-4-clause    four clause bsd( licen[sc]e)?
bsd-4-clause    all advertising materials mentioning features or use of this software
bsd-3-clause    bsd 3 clause( new| revised)?( licen[sc]e)?
bsd-3-clause    new bsd licen[sc]e
bsd-3-clause    modified bsd licen[sc]e
bsd-3-clause    revised bsd licen[sc]e
bsd-3-clause    three clause bsd( licen[sc]e)?
bsd-3-clause    3 clause bsd( licen[sc]e)?
bsd-3-clause    neither the names? of (\S+ ){1,12}may be used to endorse or promote products
bsd-2-clause    bsd 2 clause( simplified)?( licen[sc]e)?
bsd-2-clause    simplified bsd licen[sc]e
bsd-2-clause    freebsd licen[sc]e
bsd-2-clause    two clause bsd( licen[sc]e)?
bsd-2-clause    2 clause bsd( licen[sc]e)?
bsd-0-clause    0bsd
bsd-0-clause    bsd zero clause( licen[sc]e)?
bsd-0-clause    zero clause bsd( licen[sc]e)?
bsd             bsd( style)? licen[sc]e
bsd             redistribution and use in source and binary forms with or without modification
isc             isc licen[sc]e
isc             permission to use copy modify and or distribute this software for any purpose
isc             permission to use copy modify and distribute this software for any purpose
agpl-3.0        gnu affero general public licen[sc]e( version)? v? ?3( 0)?( or later| only)?
agpl-3.0        affero general public licen[sc]e( version)? v? ?3( 0)?( or later| only)?
agpl-3.0        gnu agpl( version)? v? ?3( 0)?
agpl-3.0        agpl( version)? v? ?3( 0)?( or later| only)?
agpl-3.0        agplv3( or later)?
agpl            gnu affero general public licen[sc]e
agpl            affero general public licen[sc]e
agpl            gnu agpl
agpl            agpl licen[sc]ed?
lgpl-3.0        gnu lesser general public licen[sc]e( version)? v? ?3( 0)?( or later| only)?
lgpl-3.0        lesser general public licen[sc]e( version)? v? ?3( 0)?( or later| only)?
lgpl-3.0        gnu lgpl( version)? v? ?3( 0)?
lgpl-3.0        lgpl( version)? v? ?3( 0)?( or later| only)?
lgpl-3.0        lgplv3( or later)?
lgpl-2.1        gnu lesser general public licen[sc]e( version)? v? ?2 1( or later| only)?
lgpl-2.1        lesser general public licen[sc]e( version)? v? ?2 1( or later| only)?
lgpl-2.1        gnu lgpl( version)? v? ?2 1
lgpl-2.1        lgpl( version)? v? ?2 1( or later| only)?
lgpl-2.1        lgplv2 1( or later)?
lgpl-2.0        gnu library general public licen[sc]e( version)?( v? ?2( 0)?)?
lgpl-2.0        library general public licen[sc]e( version)?( v? ?2( 0)?)?
lgpl-2.0        lgpl( version)? v? ?2( 0)?( or later| only)?
lgpl            gnu lesser general public licen[sc]e
lgpl            lesser general public licen[sc]e
lgpl            gnu lgpl
lgpl            lgpl licen[sc]ed?
gpl-3.0         gnu general public licen[sc]e( version)? v? ?3( 0)?( or later| only)?
gpl-3.0         general public licen[sc]e( version)? v? ?3( 0)?( or later| only)?
gpl-3.0         gnu gpl( version)? v? ?3( 0)?( or later| only)?
gpl-3.0         gpl( version)? v? ?3( 0)?( or later| only)?
gpl-3.0         gplv3( or later)?
gpl-3.0         gpl3( or later)?
gpl-2.0         gnu general public licen[sc]e( version)? v? ?2( 0)?( or later| only)?
gpl-2.0         general public licen[sc]e( version)? v? ?2( 0)?( or later| only)?
gpl-2.0         gnu gpl( version)? v? ?2( 0)?( or later| only)?
gpl-2.0         gpl( version)? v? ?2( 0)?( or later| only)?
gpl-2.0         gplv2( or later)?
gpl-2.0         gpl2( or later)?
gpl-1.0         gnu general public licen[sc]e( version)? v? ?1( 0)?( or later| only)?
gpl-1.0         gpl( version)? v? ?1( 0)?( or later| only)?
gpl             gnu general public licen[sc]e
gpl             general public licen[sc]e
gpl             gnu gpl
gpl             gpl licen[sc]ed?
gpl             gpl compatible
gfdl-1.3        gnu free documentation licen[sc]e( version)? v? ?1 3( or later)?
gfdl-1.3        gfdl( version)? v? ?1 3
gfdl-1.2        gnu free documentation licen[sc]e( version)? v? ?1 2( or later)?
gfdl-1.2        gfdl( version)? v? ?1 2
gfdl            gnu free documentation licen[sc]e
gfdl            gnu fdl
gfdl            gfdl
mpl-2.0         mozilla public licen[sc]e( version)? v? ?2( 0)?
mpl-2.0         mpl( version)? v? ?2( 0)?
mpl-2.0         this source code form is subject to the terms of the mozilla public license
mpl-1.1         mozilla public licen[sc]e( version)? v? ?1 1
mpl-1.1         mpl( version)? v? ?1 1
mpl-1.0         mozilla public licen[sc]e( version)? v? ?1 0
mpl             mozilla public licen[sc]e
epl-2.0         eclipse public licen[sc]e( version)? v? ?2( 0)?
epl-2.0         epl( version)? v? ?2( 0)?
epl-1.0         eclipse public licen[sc]e( version)? v? ?1( 0)?
epl-1.0         epl( version)? v? ?1( 0)?
epl             eclipse public licen[sc]e
edl-1.0         eclipse distribution licen[sc]e( version)?( v? ?1( 0)?)?
cddl-1.1        common development and distribution licen[sc]e( version)? v? ?1 1
cddl-1.1        cddl( version)? v? ?1 1
cddl-1.0        common development and distribution licen[sc]e( version)? v? ?1 0
cddl-1.0        cddl( version)? v? ?1 0
cddl            common development and distribution licen[sc]e
cpl-1.0         common public licen[sc]e( version)?( v? ?1( 0)?)?
cpal-1.0        common public attribution licen[sc]e( version)?( v? ?1( 0)?)?
eupl-1.2        european union public licen[sc]e( version)? v? ?1 2
eupl-1.2        eupl( version)? v? ?1 2
eupl-1.1        european union public licen[sc]e( version)? v? ?1 1
eupl-1.1        eupl( version)? v? ?1 1
eupl            european union public licen[sc]e
osl-3.0         open software licen[sc]e( version)?( v? ?3( 0)?)?
afl-3.0         academic free licen[sc]e( version)?( v? ?3( 0)?)?
artistic-2.0    artistic licen[sc]e( version)? v? ?2( 0)?
artistic-1.0    artistic licen[sc]e( version)? v? ?1( 0)?
artistic        artistic licen[sc]e
artistic        perl artistic licen[sc]e
artistic        same terms as perl( itself)?
bsl-1.0         boost software licen[sc]e( version)?( v? ?1( 0)?)?
busl-1.1        business source licen[sc]e( version)?( v? ?1 1)?
busl-1.1        busl 1 1
sspl-1.0        server side public licen[sc]e( version)?( v? ?1)?
elastic-2.0     elastic licen[sc]e( version)?( v? ?2( 0)?)?
ms-pl           microsoft public licen[sc]e
ms-pl           ms pl
ms-rl           microsoft reciprocal licen[sc]e
ms-rl           ms rl
zlib            zlib( libpng)? licen[sc]e
libpng          libpng licen[sc]e
openssl         openssl licen[sc]e
openldap        openldap public licen[sc]e
curl            curl licen[sc]e
php-3.0         php licen[sc]e( version)?( v? ?3( 0)?)?
php-3.01        php licen[sc]e( version)? v? ?3 01
python-2.0      python software foundation licen[sc]e( version)?( v? ?2( 0)?)?
python-2.0      psf licen[sc]e( agreement)?
ruby            ruby licen[sc]e
ruby            same terms as ruby( itself)?
postgresql      postgresql licen[sc]e
ncsa            university of illinois ncsa open source licen[sc]e
ncsa            ncsa open source licen[sc]e
upl-1.0         universal permissive licen[sc]e( version)?( v? ?1( 0)?)?
unicode         unicode( data files and software)? licen[sc]e
w3c             w3c software( notice)?( and)? licen[sc]e
wtfpl           do what the fuck you want to public licen[sc]e
wtfpl           wtfpl
beerware        beerware( licen[sc]e)?
beerware        beer ware licen[sc]e
unlicense       unlicense
unlicense       this is free and unencumbered software released into the public domain
ofl-1.1         sil open font licen[sc]e( version)?( v? ?1 1)?
ofl-1.1         open font licen[sc]e( version)?( v? ?1 1)?
ofl-1.1         ofl 1 1
lppl-1.3c       latex project public licen[sc]e( version)?( v? ?1 3c?)?
vim             vim licen[sc]e
jpl-image       jpl image use policy
sleepycat       sleepycat licen[sc]e
qpl-1.0         q public licen[sc]e( version)?( v? ?1( 0)?)?
intel           intel open source licen[sc]e
ipl-1.0         ibm public licen[sc]e( version)?( v? ?1( 0)?)?
npl-1.1         netscape public licen[sc]e( version)?( v? ?1 [01])?
apsl-2.0        apple public source licen[sc]e( version)?( v? ?2( 0)?)?
watcom-1.0      sybase open watcom public licen[sc]e
nasa-1.3        nasa open source agreement( version)?( v? ?1 3)?
odbl-1.0        open database licen[sc]e( version)?( v? ?1( 0)?)?
odbl-1.0        odbl( 1 0)?
odc-by-1.0      open data commons attribution licen[sc]e( version)?( v? ?1( 0)?)?
odc-by-1.0      odc by( 1 0)?
pddl-1.0        public domain dedication and licen[sc]e
pddl-1.0        pddl( 1 0)?
ogl-uk-3.0      open government licen[sc]e( version)?( v? ?3( 0)?)?
etalab-2.0      licence ouverte( etalab)?( version)?( v? ?2( 0)?)?
etalab-2.0      etalab open licen[sc]e
dl-de-by-2.0    datenlizenz deutschland namensnennung( version)?( 2 0)?
dl-de-zero-2.0  datenlizenz deutschland zero( version)?( 2 0)?
cdla-perm       community data licen[sc]e agreement permissive( version)?( [12] 0)?
cdla-sharing    community data licen[sc]e agreement sharing( version)?( 1 0)?
openrail        openrail( m| s)?( licen[sc]e)?
openrail        creativeml open rail m
rail            responsible ai licen[sc]e
cc0-1.0         cc0( 1 0)?( universal)?
cc0-1.0         cc zero( 1 0)?
cc0-1.0         creative commons zero( v| version)?( 1 0)?( universal)?
cc0-1.0         creative commons cc0( 1 0)?( universal)?
cc-by-nc-sa     cc by nc sa( [1-4] [05])?
cc-by-nc-sa     creative commons by nc sa( [1-4] [05])?
cc-by-nc-sa     creative commons attribution non ?commercial share ?alike( [1-4] [05])?
cc-by-nc-sa     attribution non ?commercial share ?alike [1-4] [05]( international)?
cc-by-nc-sa     creativecommons org licenses by nc sa( [1-4] [05])?
cc-by-nc-nd     cc by nc nd( [1-4] [05])?
cc-by-nc-nd     creative commons by nc nd( [1-4] [05])?
cc-by-nc-nd     creative commons attribution non ?commercial no ?deriv(s|atives|ative works)( [1-4] [05])?
cc-by-nc-nd     attribution non ?commercial no ?deriv(s|atives|ative works) [1-4] [05]( international)?
cc-by-nc-nd     creativecommons org licenses by nc nd( [1-4] [05])?
cc-by-nc        cc by nc( [1-4] [05])?
cc-by-nc        creative commons by nc( [1-4] [05])?
cc-by-nc        creative commons attribution non ?commercial( [1-4] [05])?
cc-by-nc        attribution non ?commercial [1-4] [05]( international)?
cc-by-nc        creativecommons org licenses by nc( [1-4] [05])?
cc-by-sa        cc by sa( [1-4] [05])?
cc-by-sa        creative commons by sa( [1-4] [05])?
cc-by-sa        creative commons attribution share ?alike( [1-4] [05])?
cc-by-sa        attribution share ?alike [1-4] [05]( international)?
cc-by-sa        creativecommons org licenses by sa( [1-4] [05])?
cc-by-nd        cc by nd( [1-4] [05])?
cc-by-nd        creative commons by nd( [1-4] [05])?
cc-by-nd        creative commons attribution no ?deriv(s|atives|ative works)( [1-4] [05])?
cc-by-nd        attribution no ?deriv(s|atives|ative works) [1-4] [05]( international)?
cc-by-nd        creativecommons org licenses by nd( [1-4] [05])?
cc-by           cc by( [1-4] [05])?
cc-by           creative commons by( [1-4] [05])?
cc-by           creative commons attribution( licen[sc]e)?( [1-4] [05])?( international| unported)?
cc-by           attribution [1-4] [05] (international|unported|generic)
cc-by           creativecommons org licenses by( [1-4] [05])?
cc              creative commons licen[sc]e
cc-pd           public domain mark( 1 0)?
cc-pd           creativecommons org publicdomain (mark|zero)( 1 0)?
public-domain   public domain dedication
public-domain   released into the public domain
public-domain   dedicated to the public domain
public-domain   placed in the public domain
public-domain   no known copyright( restrictions)?
non-commercial  for non ?commercial use only
non-commercial  for personal use only
non-commercial  for research( and educational)? purposes only
non-commercial  non ?commercial purposes only
proprietary     proprietary and confidential
proprietary     confidential and proprietary( information)?
proprietary     unauthorized (copying|reproduction|use|distribution) (of this (file|material|work) )?(via any medium )?is strictly prohibited
proprietary     unauthorised (copying|reproduction|use|distribution) (of this (file|material|work) )?(via any medium )?is strictly prohibited
proprietary     no part of this (publication|book|work|document) may be reproduced
proprietary     may not be (reproduced|copied|redistributed) without( prior| express| written){0,3} (permission|consent)
proprietary     reproduction in whole or in part( without( written)? permission)? is prohibited
proprietary     end user licen[sc]e agreement
proprietary     commercial licen[sc]e( agreement)?
reserved        all rights( are)? reserved
reserved        alle rechte vorbehalten
reserved        tous droits r[ée]serv[ée]s
reserved        todos los derechos reservados
reserved        tutti i diritti( sono)? riservati
copyright       copyright( c)? ?(19|20)\d\d( (19|20)\d\d)*
copyright       copyright c
copyright       © (19|20)\d\d( (19|20)\d\d)*
spdx            spdx licen[sc]e identifier \S+
"""
